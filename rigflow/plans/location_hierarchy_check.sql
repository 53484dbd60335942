-- Current locations with an unknown parent or a path not extending the parent's.
SELECT loin_nm_local_instalacao, loin_cd_local_superior,
  CASE WHEN loin_cd_local_superior NOT IN (SELECT loin_nm_local_instalacao FROM func_locations) THEN 'pai_inexistente'
       WHEN NOT (starts_with(loin_nm_local_instalacao, loin_cd_local_superior || '.')
                 OR starts_with(loin_nm_local_instalacao, loin_cd_local_superior || '-')) THEN 'caminho_incoerente' END AS problema
FROM ({current_locations}) c
WHERE loin_cd_local_superior IS NOT NULL AND problema IS NOT NULL
