-- Closed intervals per object and code.
SELECT objeto, codigo, count(*) AS n_vezes, sum(horas) AS horas_total
FROM ({measure_status_intervals}) i
WHERE fim IS NOT NULL
GROUP BY objeto, codigo
