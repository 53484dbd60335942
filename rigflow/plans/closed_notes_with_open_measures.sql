-- Current ZR notes settled or eliminated by their own status while measures are pending.
WITH n AS (
  SELECT nota, left(local_instalacao, 6) AS cod_plat,
    CASE
      WHEN strpos(u, 'MREL') > 0 THEN '6 - ELIMINADA'
      WHEN strpos(u, 'MSEN') > 0 THEN '5 - QUITADA/ENCERRADA'
    END AS sit_nota
  FROM (SELECT *, upper(status_sistema || ' ' || status_usuario) AS u FROM ({current_notes}) c
        WHERE upper(rtrim(tipo_nota)) = 'ZR') x
), p AS (SELECT nota, count(*) AS n_medidas_pendentes FROM ({measure_summary}) s WHERE pend = 1 GROUP BY nota)
SELECT n.nota, n.cod_plat, n.sit_nota, p.n_medidas_pendentes FROM n JOIN p ON p.nota = n.nota WHERE n.sit_nota IS NOT NULL
