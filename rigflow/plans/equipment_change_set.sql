-- In-scope equipment changes after the bookmark, latest per key, marked update or insert.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'equipment'),
ch AS (
  SELECT e.* FROM equipment e, w
  WHERE (w.w IS NULL OR e.equi_df_atualizacao_ods > w.w) AND e.equi_cd_equipamento IS NOT NULL
    AND EXISTS (SELECT 1 FROM platforms p WHERE p.em_escopo AND starts_with(e.loin_nm_local_instalacao, p.cod_plat))
),
k AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY equi_cd_equipamento ORDER BY equi_df_atualizacao_ods DESC NULLS LAST, equi_cd_equipamento DESC NULLS LAST, equi_tx_descricao DESC NULLS LAST, equi_cd_tag DESC NULLS LAST, equi_cd_categoria DESC NULLS LAST, equi_nm_fabricante DESC NULLS LAST, equi_cd_modelo DESC NULLS LAST, equi_cd_numero_serie DESC NULLS LAST, loin_nm_local_instalacao DESC NULLS LAST, equi_dt_inicio_validade DESC NULLS LAST, equi_in_status DESC NULLS LAST) AS rn__ FROM ch) WHERE rn__ = 1)
SELECT k.*, CASE WHEN k.equi_cd_equipamento IN (SELECT equi_cd_equipamento FROM equipment_target) THEN 'update' ELSE 'insert' END AS acao
FROM k
