-- Location validity intervals per equipment from the feed versions.
WITH v AS (
  SELECT equi_cd_equipamento, equi_df_atualizacao_ods AS t, max(loin_nm_local_instalacao) AS loc
  FROM equipment WHERE equi_cd_equipamento IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, lag(loc) OVER (PARTITION BY equi_cd_equipamento ORDER BY t) AS prev_loc,
         row_number() OVER (PARTITION BY equi_cd_equipamento ORDER BY t) AS rn
  FROM v
), starts AS (SELECT * FROM s WHERE rn = 1 OR prev_loc IS DISTINCT FROM loc)
SELECT equi_cd_equipamento, loc AS loin_nm_local_instalacao, t AS valido_de,
  lead(t) OVER (PARTITION BY equi_cd_equipamento ORDER BY t) AS valido_ate,
  CAST(CASE WHEN lead(t) OVER (PARTITION BY equi_cd_equipamento ORDER BY t) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS atual
FROM starts
