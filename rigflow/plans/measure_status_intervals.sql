-- Each latest-version event with the next event's time of the same object.
WITH e AS (
  SELECT objeto, hiso_qn_modificacao_status, hiso_cd_status_objeto,
         upper(trim(hiso_tx_breve_status)) AS codigo, hiso_dt_modificacao_status AS inicio,
         CASE WHEN hiso_in_status_inativo IS NULL THEN 1 ELSE 0 END AS ativo
  FROM ({status_history_latest_version}) v
)
SELECT objeto, hiso_qn_modificacao_status, hiso_cd_status_objeto, codigo, inicio,
       lead(inicio) OVER w AS fim,
       (epoch_us(lead(inicio) OVER w) - epoch_us(inicio)) / 3600000000.0 AS horas,
       ativo
FROM e
WINDOW w AS (PARTITION BY objeto ORDER BY inicio ASC NULLS FIRST, hiso_qn_modificacao_status ASC NULLS FIRST,
             hiso_cd_status_objeto ASC NULLS FIRST)
