-- Consecutive code pairs over all objects.
WITH e AS (
  SELECT objeto, upper(trim(hiso_tx_breve_status)) AS codigo,
         lead(upper(trim(hiso_tx_breve_status))) OVER w AS para,
         lead(hiso_dt_modificacao_status) OVER w AS next_t
  FROM ({status_history_latest_version}) v
  WINDOW w AS (PARTITION BY objeto ORDER BY hiso_dt_modificacao_status ASC NULLS FIRST,
               hiso_qn_modificacao_status ASC NULLS FIRST, hiso_cd_status_objeto ASC NULLS FIRST)
)
SELECT codigo AS de, para, count(*) AS n_transicoes, count(DISTINCT objeto) AS n_objetos
FROM e WHERE next_t IS NOT NULL
GROUP BY codigo, para
