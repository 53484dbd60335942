-- History rows loaded at or after the bookmark whose status changed before it.
WITH w AS (SELECT max(ultima_atualizacao) AS w FROM load_control WHERE nome_tabela = 'status_history')
SELECT DISTINCT h.*, (epoch_us(h.hiso_df_atualizacao_ods) - epoch_us(h.hiso_dt_modificacao_status)) / 86400000000.0 AS atraso_dias
FROM status_history h, w
WHERE h.hiso_df_atualizacao_ods >= w.w AND h.hiso_dt_modificacao_status < w.w
