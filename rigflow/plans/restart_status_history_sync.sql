-- History table after a stopped run and a rerun from the same bookmark: each qualifying row once.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'status_history')
SELECT DISTINCT h.* FROM status_history h, w
WHERE (w.w IS NULL OR h.hiso_df_atualizacao_ods >= w.w)
  AND h.hiso_cd_objeto IN (SELECT objeto_sem_espaco FROM ({scoped_zr_measures}) s)
