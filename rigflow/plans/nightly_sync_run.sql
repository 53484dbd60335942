-- Rows loaded and new bookmark per sync job.
WITH lc AS (SELECT nome_tabela, max(ultima_atualizacao) AS w FROM load_control GROUP BY 1),
j(nome_tabela, linhas, newest) AS (
  SELECT 'equipment', (SELECT count(*) FROM ({equipment_change_set}) a), (SELECT max(equi_df_atualizacao_ods) FROM ({equipment_change_set}) a)
  UNION ALL SELECT 'func_locations', (SELECT count(*) FROM ({func_location_change_set}) a), (SELECT max(loin_df_atualizacao_ods) FROM ({func_location_change_set}) a)
  UNION ALL SELECT 'status_history', (SELECT count(*) FROM ({sync_status_history}) a), (SELECT max(hiso_df_atualizacao_ods) FROM ({sync_status_history}) a)
  UNION ALL SELECT 'long_text', (SELECT count(*) FROM ({sync_long_text}) a), (SELECT max(telo_df_atualizacao_ods) FROM ({sync_long_text}) a)
)
SELECT j.nome_tabela, CAST(j.linhas AS BIGINT) AS linhas, coalesce(j.newest, lc.w) AS ultima_atualizacao
FROM j LEFT JOIN lc ON lc.nome_tabela = j.nome_tabela
