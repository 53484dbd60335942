-- Work-order rows whose stage implies a flag that is 0.
WITH r AS ({work_order_report})
SELECT ordem, status_ordem, sit_ordem,
  CASE sit_ordem WHEN '1 - Ordem Aberta' THEN 'aber' WHEN '2 - Ordem Liberada' THEN 'lib'
    WHEN '3 - Ordem Conf.Parcial' THEN 'lib_cnpa' WHEN '4 - Ordem Conf.Final' THEN 'lib_conf'
    WHEN '5 - Ordem Encerrada tecnicamente' THEN 'ente' WHEN '6 - Ordem Comercialmente' THEN 'ence' END AS conflito
FROM r
WHERE ordem IS NOT NULL AND (
  (sit_ordem = '1 - Ordem Aberta' AND aber = 0) OR (sit_ordem = '2 - Ordem Liberada' AND lib = 0)
  OR (sit_ordem = '3 - Ordem Conf.Parcial' AND lib_cnpa = 0) OR (sit_ordem = '4 - Ordem Conf.Final' AND lib_conf = 0)
  OR (sit_ordem = '5 - Ordem Encerrada tecnicamente' AND ente = 0) OR (sit_ordem = '6 - Ordem Comercialmente' AND ence = 0))
