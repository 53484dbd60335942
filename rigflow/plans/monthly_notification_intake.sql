-- Current notes created per platform, type and month.
SELECT left(local_instalacao, 6) AS cod_plat, upper(rtrim(tipo_nota)) AS tipo,
       CAST(date_trunc('month', data_criacao) AS DATE) AS mes, count(*) AS n_notas
FROM ({current_notes}) c GROUP BY 1, 2, 3
