-- Latest-version status changes per user and month.
SELECT hiso_cd_usuario_modificacao AS usuario, CAST(date_trunc('month', hiso_dt_modificacao_status) AS DATE) AS mes,
       count(*) AS n_mudancas, count(DISTINCT objeto) AS n_objetos
FROM ({status_history_latest_version}) v
GROUP BY 1, 2
