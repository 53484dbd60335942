-- Measure objects reaching history or text rows only when spaces are ignored.
WITH o AS (SELECT DISTINCT numero_objeto FROM measures),
s(fonte, k) AS (
  SELECT 'historico', hiso_cd_objeto FROM status_history
  UNION ALL SELECT 'texto', telo_cd_objeto FROM long_text
)
SELECT o.numero_objeto, s.fonte,
       count(*) FILTER (WHERE s.k = o.numero_objeto) AS n_exatas, count(*) AS n_sem_espaco
FROM o JOIN s ON replace(s.k, ' ', '') = replace(o.numero_objeto, ' ', '')
GROUP BY o.numero_objeto, s.fonte
HAVING count(*) > count(*) FILTER (WHERE s.k = o.numero_objeto)
