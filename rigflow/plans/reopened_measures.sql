-- Objects with an active reopening event after their first active MSUC.
WITH e AS (
  SELECT objeto, upper(trim(hiso_tx_breve_status)) AS codigo, hiso_dt_modificacao_status AS t,
         hiso_qn_modificacao_status AS q, hiso_cd_status_objeto AS c,
         row_number() OVER (PARTITION BY objeto ORDER BY hiso_dt_modificacao_status ASC NULLS FIRST,
                            hiso_qn_modificacao_status ASC NULLS FIRST, hiso_cd_status_objeto ASC NULLS FIRST) AS pos
  FROM ({status_history_latest_version}) v
  WHERE hiso_in_status_inativo IS NULL
),
m AS (SELECT objeto, min(pos) AS pos FROM e WHERE codigo = 'MSUC' GROUP BY objeto),
r AS (
  SELECT e.objeto, min(e.pos) AS rpos FROM e JOIN m ON e.objeto = m.objeto
  WHERE e.pos > m.pos AND e.codigo IN ('INIT', 'CTEC', 'PH', 'RECB', 'MEDE') GROUP BY e.objeto
)
SELECT r.objeto, em.t AS dt_msuc, er.t AS dt_reabertura, er.codigo AS codigo_reabertura
FROM r JOIN m ON r.objeto = m.objeto
JOIN e em ON em.objeto = m.objeto AND em.pos = m.pos
JOIN e er ON er.objeto = r.objeto AND er.pos = r.rpos
