-- Planned and actual operation hours per platform and stage of the current work orders.
WITH r AS ({current_work_order_report}),
o AS (SELECT DISTINCT * FROM order_operations),
per_order AS (
  SELECT ordem, count(DISTINCT {'s': sequencia_criacao_oper, 'op': operacao}) AS ops,
         sum(trabalho) AS plan, sum(trabalho_real) AS real
  FROM o GROUP BY ordem
)
SELECT r.cod_plat, r.sit_ordem, count(*) AS n_ordens, count(p.ordem) AS n_ordens_com_operacoes,
       CAST(coalesce(sum(p.ops), 0) AS BIGINT) AS n_operacoes,
       sum(p.plan) AS horas_planejadas, sum(p.real) AS horas_reais,
       CASE WHEN sum(p.plan) > 0 THEN sum(p.real) / sum(p.plan) END AS razao_real_planejado
FROM r LEFT JOIN per_order p ON r.ordem = p.ordem
GROUP BY r.cod_plat, r.sit_ordem
