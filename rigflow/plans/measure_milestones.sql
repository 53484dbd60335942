-- Latest active date per object of each milestone code.
SELECT hiso_cd_objeto,
  max(CASE WHEN c = 'PH' THEN hiso_dt_modificacao_status END) AS ph,
  max(CASE WHEN c = 'MSUC' THEN hiso_dt_modificacao_status END) AS msuc,
  max(CASE WHEN c = 'ELIM' THEN hiso_dt_modificacao_status END) AS elim,
  max(CASE WHEN c = 'CANC' THEN hiso_dt_modificacao_status END) AS canc
FROM (SELECT *, upper(rtrim(hiso_tx_breve_status)) AS c FROM status_history) h
WHERE hiso_in_status_inativo IS NULL AND c IN ('PH', 'MSUC', 'ELIM', 'CANC')
GROUP BY hiso_cd_objeto
