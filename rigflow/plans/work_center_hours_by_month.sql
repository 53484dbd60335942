-- Planned and actual hours per work center and month over distinct operations.
SELECT upper(trim(ct)) AS ct, CAST(date_trunc('month', data_inicio) AS DATE) AS mes,
       sum(trabalho) AS horas_planejadas, sum(trabalho_real) AS horas_reais, count(*) AS n_operacoes
FROM (SELECT DISTINCT * FROM order_operations) o WHERE data_inicio IS NOT NULL GROUP BY 1, 2
