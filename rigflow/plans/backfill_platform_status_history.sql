-- Whole history of the smallest out-of-scope platform's ZR measures, each row once.
WITH p AS (SELECT min(cod_plat) AS p FROM platforms WHERE NOT em_escopo)
SELECT DISTINCT h.* FROM status_history h
WHERE h.hiso_cd_objeto IN (
  SELECT replace(m.numero_objeto, ' ', '') FROM measures m JOIN notifications n ON m.numero_nota = n.nota, p
  WHERE n.tipo_nota = 'ZR' AND starts_with(n.local_instalacao, p.p))
