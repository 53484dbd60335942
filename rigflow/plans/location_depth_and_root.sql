-- Depth and topmost ancestor of every current location.
WITH a AS ({location_ancestors}), cur AS ({current_locations}),
d AS (SELECT local, max(distancia) AS profundidade, arg_max(ancestral, distancia) AS raiz FROM a GROUP BY local)
SELECT c.loin_nm_local_instalacao AS local, CAST(coalesce(d.profundidade, 0) AS INTEGER) AS profundidade,
  coalesce(d.raiz, c.loin_nm_local_instalacao) AS raiz, left(coalesce(d.raiz, c.loin_nm_local_instalacao), 6) AS cod_plat_raiz
FROM cur c LEFT JOIN d ON d.local = c.loin_nm_local_instalacao
