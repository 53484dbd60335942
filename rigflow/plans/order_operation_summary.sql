-- Per order: operations, work and confirmations over distinct operation rows.
WITH o AS (SELECT DISTINCT * FROM order_operations)
SELECT ordem, count(DISTINCT (sequencia_criacao_oper, operacao)) AS n_operacoes,
       sum(trabalho) AS trabalho_planejado, sum(trabalho_real) AS trabalho_real,
       count(*) FILTER (WHERE confirmacao IS NOT NULL) AS n_confirmadas,
       CAST(sum(qtde_apropriacoes) AS BIGINT) AS apropriacoes,
       CAST(max(CASE WHEN ordem IN (SELECT ordem FROM work_orders WHERE ordem IS NOT NULL) THEN 1 ELSE 0 END) AS INTEGER) AS ordem_existe
FROM o GROUP BY ordem
