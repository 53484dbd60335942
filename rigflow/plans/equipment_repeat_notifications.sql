-- Notes raised within 30 days of the previous note on the same equipment.
WITH c AS (
  SELECT equipamento, nota, data_criacao,
    lag(nota) OVER w AS prev_nota, lag(data_criacao) OVER w AS prev_t
  FROM ({current_notes}) x WHERE equipamento IS NOT NULL
  WINDOW w AS (PARTITION BY equipamento ORDER BY data_criacao, nota)
)
SELECT equipamento, nota, prev_nota AS nota_anterior, (epoch_us(data_criacao) - epoch_us(prev_t)) / 3600000000.0 AS horas
FROM c WHERE prev_nota IS NOT NULL AND (epoch_us(data_criacao) - epoch_us(prev_t)) / 3600000000.0 <= 720
