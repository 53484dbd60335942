-- Rows, distinct rows and repeats per table.
SELECT tabela, n_linhas, n_distintas, n_linhas - n_distintas AS n_repetidas FROM (
  SELECT 'platforms' AS tabela, (SELECT count(*) FROM platforms) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM platforms)) AS n_distintas
  UNION ALL SELECT 'load_control' AS tabela, (SELECT count(*) FROM load_control) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM load_control)) AS n_distintas
  UNION ALL SELECT 'notifications' AS tabela, (SELECT count(*) FROM notifications) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM notifications)) AS n_distintas
  UNION ALL SELECT 'measures' AS tabela, (SELECT count(*) FROM measures) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM measures)) AS n_distintas
  UNION ALL SELECT 'status_history' AS tabela, (SELECT count(*) FROM status_history) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM status_history)) AS n_distintas
  UNION ALL SELECT 'long_text' AS tabela, (SELECT count(*) FROM long_text) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM long_text)) AS n_distintas
  UNION ALL SELECT 'work_orders' AS tabela, (SELECT count(*) FROM work_orders) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM work_orders)) AS n_distintas
  UNION ALL SELECT 'order_operations' AS tabela, (SELECT count(*) FROM order_operations) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_operations)) AS n_distintas
  UNION ALL SELECT 'equipment' AS tabela, (SELECT count(*) FROM equipment) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM equipment)) AS n_distintas
  UNION ALL SELECT 'equipment_target' AS tabela, (SELECT count(*) FROM equipment_target) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM equipment_target)) AS n_distintas
  UNION ALL SELECT 'func_locations' AS tabela, (SELECT count(*) FROM func_locations) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM func_locations)) AS n_distintas
  UNION ALL SELECT 'func_locations_target' AS tabela, (SELECT count(*) FROM func_locations_target) AS n_linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM func_locations_target)) AS n_distintas
)
