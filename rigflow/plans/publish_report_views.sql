-- Row and column counts of the five published report views.
SELECT 'measure_detail' AS view_name, (SELECT count(*) FROM ({measure_detail}) a) AS n_linhas, 43 AS n_colunas
UNION ALL SELECT 'measure_report', (SELECT count(*) FROM ({measure_report}) a), 30
UNION ALL SELECT 'notification_report', (SELECT count(*) FROM ({notification_report}) a), 31
UNION ALL SELECT 'work_order_report', (SELECT count(*) FROM ({work_order_report}) a), 25
UNION ALL SELECT 'operation_report', (SELECT count(*) FROM ({operation_report}) a), 25
