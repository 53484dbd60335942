-- Moves of equipment between platforms over consecutive location intervals.
WITH i AS ({equipment_location_history}),
s AS (SELECT equi_cd_equipamento, left(loin_nm_local_instalacao, 6) AS de,
        lead(left(loin_nm_local_instalacao, 6)) OVER (PARTITION BY equi_cd_equipamento ORDER BY valido_de) AS para,
        lead(valido_de) OVER (PARTITION BY equi_cd_equipamento ORDER BY valido_de) AS nt
      FROM i)
SELECT de, para, count(*) AS n_movimentos, count(DISTINCT equi_cd_equipamento) AS n_equipamentos
FROM s WHERE nt IS NOT NULL AND de IS NOT NULL AND para IS NOT NULL AND de <> para GROUP BY de, para
