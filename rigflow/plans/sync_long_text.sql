-- Text lines of scoped objects (spaces ignored) loaded strictly after the bookmark, each once.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'long_text')
SELECT DISTINCT t.* FROM long_text t, w
WHERE (w.w IS NULL OR t.telo_df_atualizacao_ods > w.w)
  AND replace(t.telo_cd_objeto, ' ', '') IN (SELECT objeto_sem_espaco FROM ({scoped_zr_measures}) s)
