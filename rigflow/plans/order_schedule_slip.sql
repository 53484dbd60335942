-- Finish slip in days per current order.
SELECT ordem, left(local_instalacao, 6) AS cod_plat,
       (epoch_us(data_fim_real) - epoch_us(data_base_fim)) / 86400000000.0 AS dias_atraso,
       CAST(CASE WHEN data_fim_real > data_base_fim THEN 1 ELSE 0 END AS INTEGER) AS atrasada
FROM ({current_orders}) c WHERE data_fim_real IS NOT NULL
