-- Ten pieces of equipment with the most notes per platform.
WITH c AS (
  SELECT left(local_instalacao, 6) AS cod_plat, equipamento, count(DISTINCT nota) AS n_notas
  FROM ({current_notes}) c WHERE equipamento IS NOT NULL AND local_instalacao IS NOT NULL GROUP BY 1, 2
)
SELECT cod_plat, CAST(posicao AS INTEGER) AS posicao, equipamento, n_notas FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_plat ORDER BY n_notas DESC, equipamento ASC) AS posicao FROM c
) WHERE posicao <= 10
