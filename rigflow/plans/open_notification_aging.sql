-- Open current notes per platform and age bucket at 2026-01-01.
WITH a AS (
  SELECT left(local_instalacao, 6) AS cod_plat,
         floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(data_criacao)) / 86400000000.0) AS age
  FROM ({current_notes}) c WHERE data_encerramento IS NULL AND data_ultima_modificacao IS NULL
)
SELECT cod_plat, CASE WHEN age >= 366 THEN '>365' WHEN age >= 91 THEN '91-365' WHEN age >= 31 THEN '31-90' ELSE '0-30' END AS faixa,
       count(*) AS n_notas
FROM a GROUP BY 1, 2
