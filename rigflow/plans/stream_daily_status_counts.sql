-- Status changes per day and code over all history rows.
SELECT CAST(hiso_dt_modificacao_status AS DATE) AS dia, upper(trim(hiso_tx_breve_status)) AS codigo, count(*) AS n_mudancas
FROM status_history GROUP BY 1, 2
