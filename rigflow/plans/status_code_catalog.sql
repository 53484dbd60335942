-- Codes found in every status field with the rows holding each.
WITH f(fonte, v) AS (
  SELECT 'notifications.status_sistema', status_sistema FROM notifications
  UNION ALL SELECT 'notifications.status_usuario', status_usuario FROM notifications
  UNION ALL SELECT 'measures.texto_status_sistema', texto_status_sistema FROM measures
  UNION ALL SELECT 'measures.texto_status_usuario', texto_status_usuario FROM measures
  UNION ALL SELECT 'work_orders.status_sistema_ordem', status_sistema_ordem FROM work_orders
  UNION ALL SELECT 'work_orders.status_usuario_ordem', status_usuario_ordem FROM work_orders
  UNION ALL SELECT 'order_operations.status_sistema_operacao', status_sistema_operacao FROM order_operations
  UNION ALL SELECT 'order_operations.status_usuario_operacao', status_usuario_operacao FROM order_operations
), c AS (
  SELECT fonte, unnest(list_distinct(list_filter(string_split(upper(v), ' '), lambda x: x <> ''))) AS codigo
  FROM f WHERE v IS NOT NULL
)
SELECT fonte, codigo, count(*) AS n_linhas FROM c GROUP BY fonte, codigo
