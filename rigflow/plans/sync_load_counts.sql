-- Rows extracted, quarantined, updated and inserted per platform by one equipment sync.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'equipment'),
ch AS (
  SELECT e.* FROM equipment e, w
  WHERE (w.w IS NULL OR e.equi_df_atualizacao_ods > w.w)
    AND EXISTS (SELECT 1 FROM platforms p WHERE p.em_escopo AND starts_with(e.loin_nm_local_instalacao, p.cod_plat))
),
c AS (
  SELECT left(loin_nm_local_instalacao, 6) AS cod_plat, 'extraida' AS acao, count(*) AS n FROM ch GROUP BY 1
  UNION ALL SELECT left(loin_nm_local_instalacao, 6), 'quarentena', count(*) FROM ch WHERE equi_cd_equipamento IS NULL GROUP BY 1
  UNION ALL SELECT left(loin_nm_local_instalacao, 6), CASE acao WHEN 'update' THEN 'atualizada' ELSE 'inserida' END, count(*)
    FROM ({equipment_change_set}) k GROUP BY 1, 2
)
SELECT cod_plat, acao, n FROM c WHERE n > 0
