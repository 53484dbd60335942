-- Ancestors of every current location by following parents, stopping before a revisit.
WITH RECURSIVE cur AS ({current_locations}),
e AS (SELECT loin_nm_local_instalacao AS c, loin_cd_local_superior AS p FROM cur
      WHERE loin_cd_local_superior IN (SELECT loin_nm_local_instalacao FROM cur)),
a(local, ancestral, distancia, path) AS (
  SELECT c, p, 1, [c, p] FROM e WHERE c <> p
  UNION ALL
  SELECT a.local, e.p, a.distancia + 1, list_append(a.path, e.p)
  FROM a JOIN e ON a.ancestral = e.c WHERE NOT list_contains(a.path, e.p)
)
SELECT local, ancestral, CAST(distancia AS INTEGER) AS distancia FROM a
