-- Referencing rows and dangling references per relation.
WITH r(relacao, v, hit) AS (
  SELECT 'medida_nota', numero_nota, numero_nota IN (SELECT nota FROM notifications) FROM measures
  UNION ALL SELECT 'historico_medida', replace(hiso_cd_objeto, ' ', ''), replace(hiso_cd_objeto, ' ', '') IN (SELECT replace(numero_objeto, ' ', '') FROM measures) FROM status_history
  UNION ALL SELECT 'texto_medida', replace(telo_cd_objeto, ' ', ''), replace(telo_cd_objeto, ' ', '') IN (SELECT replace(numero_objeto, ' ', '') FROM measures) FROM long_text
  UNION ALL SELECT 'operacao_ordem', ordem, ordem IN (SELECT ordem FROM work_orders WHERE ordem IS NOT NULL) FROM order_operations
  UNION ALL SELECT 'nota_ordem', ordem, ordem IN (SELECT ordem FROM work_orders WHERE ordem IS NOT NULL) FROM notifications
  UNION ALL SELECT 'medida_ordem', numero_ordem_manuntecao, numero_ordem_manuntecao IN (SELECT ordem FROM work_orders WHERE ordem IS NOT NULL) FROM measures
  UNION ALL SELECT 'nota_equipamento', equipamento, equipamento IN (SELECT equi_cd_equipamento FROM equipment WHERE equi_cd_equipamento IS NOT NULL) FROM notifications
  UNION ALL SELECT 'equipamento_local', loin_nm_local_instalacao, loin_nm_local_instalacao IN (SELECT loin_nm_local_instalacao FROM func_locations) FROM equipment
  UNION ALL SELECT 'local_pai', loin_cd_local_superior, loin_cd_local_superior IN (SELECT loin_nm_local_instalacao FROM func_locations) FROM func_locations
)
SELECT relacao, count(*) AS n_linhas, count(*) FILTER (WHERE NOT hit) AS n_orfas
FROM r WHERE v IS NOT NULL AND trim(v) <> ''
GROUP BY relacao
