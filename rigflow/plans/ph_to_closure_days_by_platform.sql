-- Exact median and mean days from action-plan approval to closure.
SELECT cod_plat, count(*) AS n_medidas, median(d) AS mediana_dias, avg(d) AS media_dias
FROM (SELECT cod_plat, (epoch_us(dt_encerramento) - epoch_us(dt_ph)) / 86400000000.0 AS d
      FROM ({measure_summary}) s WHERE dt_ph IS NOT NULL AND dt_encerramento IS NOT NULL AND dt_encerramento >= dt_ph) x
GROUP BY cod_plat
