-- Days from creation to closure of closed current notes.
SELECT left(local_instalacao, 6) AS cod_plat, upper(rtrim(tipo_nota)) AS tipo, count(*) AS n_fechadas,
       avg((epoch_us(data_encerramento) - epoch_us(data_criacao)) / 86400000000.0) AS media_dias,
       max((epoch_us(data_encerramento) - epoch_us(data_criacao)) / 86400000000.0) AS max_dias
FROM ({current_notes}) c WHERE data_encerramento IS NOT NULL GROUP BY 1, 2
