-- One dashboard row per platform: open notes, pending and overdue measures, open orders.
WITH nr AS ({current_notification_report}),
orr AS ({current_work_order_report}),
s AS ({measure_summary}),
a AS (SELECT cod_plat, count(*) AS n FROM nr WHERE pend = 1 GROUP BY 1),
b AS (SELECT cod_plat, count(*) AS n FROM s WHERE pend = 1 GROUP BY 1),
c AS (SELECT cod_plat, count(*) AS n FROM s WHERE pend = 1 AND dt_venc < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1),
d AS (SELECT cod_plat, count(*) AS n FROM orr WHERE aber = 1 OR lib = 1 GROUP BY 1)
SELECT p.cod_plat, p.em_escopo, coalesce(a.n, 0) AS n_notas_abertas, coalesce(b.n, 0) AS n_medidas_pendentes,
  coalesce(c.n, 0) AS n_medidas_vencidas, coalesce(d.n, 0) AS n_ordens_abertas
FROM platforms p LEFT JOIN a ON a.cod_plat = p.cod_plat LEFT JOIN b ON b.cod_plat = p.cod_plat
LEFT JOIN c ON c.cod_plat = p.cod_plat LEFT JOIN d ON d.cod_plat = p.cod_plat
