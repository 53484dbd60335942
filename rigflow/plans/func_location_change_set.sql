-- In-scope location changes after the bookmark, latest per key, marked update or insert.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'func_locations'),
ch AS (
  SELECT f.* FROM func_locations f, w
  WHERE (w.w IS NULL OR f.loin_df_atualizacao_ods > w.w) AND f.loin_nm_local_instalacao IS NOT NULL
    AND EXISTS (SELECT 1 FROM platforms p WHERE p.em_escopo AND starts_with(f.loin_nm_local_instalacao, p.cod_plat))
),
k AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY loin_nm_local_instalacao ORDER BY loin_df_atualizacao_ods DESC NULLS LAST, loin_nm_local_instalacao DESC NULLS LAST, loin_tx_descricao DESC NULLS LAST, loin_cd_local_superior DESC NULLS LAST, loin_cd_categoria DESC NULLS LAST, loin_cd_centro_planejamento DESC NULLS LAST, loin_in_status DESC NULLS LAST, loin_df_atualizacao_staging DESC NULLS LAST) AS rn__ FROM ch) WHERE rn__ = 1)
SELECT k.*, CASE WHEN k.loin_nm_local_instalacao IN (SELECT loin_nm_local_instalacao FROM func_locations_target) THEN 'update' ELSE 'insert' END AS acao
FROM k
