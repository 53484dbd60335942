-- Current measures pointing to a work order, with the current order's stage.
WITH m AS (SELECT numero_objeto, trim(numero_ordem_manuntecao) AS ordem FROM ({current_measures}) x
           WHERE numero_ordem_manuntecao IS NOT NULL AND trim(numero_ordem_manuntecao) <> ''),
r AS ({current_work_order_report})
SELECT m.numero_objeto, m.ordem, r.sit_ordem, CAST(CASE WHEN r.ordem IS NULL THEN 0 ELSE 1 END AS INTEGER) AS ordem_existe
FROM m LEFT JOIN r ON r.ordem = m.ordem
