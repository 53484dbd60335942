-- Notes per current location over itself and its subtree.
WITH a AS ({location_ancestors}), cur AS ({current_locations}),
n AS (SELECT local_instalacao AS local, count(*) AS n,
             count(*) FILTER (WHERE data_encerramento IS NULL AND data_ultima_modificacao IS NULL) AS o
      FROM ({current_notes}) x GROUP BY 1),
sub AS (SELECT a.ancestral AS local, sum(n.n) AS n, sum(n.o) AS o FROM a JOIN n ON n.local = a.local GROUP BY 1)
SELECT c.loin_nm_local_instalacao AS local, CAST(coalesce(n.n, 0) AS BIGINT) AS n_notas_diretas,
  CAST(coalesce(n.n, 0) + coalesce(sub.n, 0) AS BIGINT) AS n_notas_subarvore,
  CAST(coalesce(n.o, 0) + coalesce(sub.o, 0) AS BIGINT) AS n_abertas_subarvore
FROM cur c LEFT JOIN n ON n.local = c.loin_nm_local_instalacao LEFT JOIN sub ON sub.local = c.loin_nm_local_instalacao
