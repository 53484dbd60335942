-- Notes per year of service of every current piece of equipment, service measured up to the latest note creation in the feed.
WITH cur AS ({current_notes}),
as_of AS (SELECT max(data_criacao) AS t FROM notifications),
counts AS (SELECT equipamento, count(*) AS n FROM cur WHERE equipamento IS NOT NULL GROUP BY equipamento),
eq AS (
  SELECT e.equi_cd_equipamento, left(e.loin_nm_local_instalacao, 6) AS cod_plat,
         (epoch_us((SELECT t FROM as_of)) - epoch_us(e.equi_dt_inicio_validade)) / 86400000000.0 / 365.25 AS anos_servico
  FROM ({current_equipment_feed}) e
)
SELECT eq.equi_cd_equipamento, eq.cod_plat, CAST(coalesce(c.n, 0) AS BIGINT) AS n_notas, eq.anos_servico,
       CASE WHEN eq.anos_servico > 0 THEN coalesce(c.n, 0) / eq.anos_servico END AS notas_por_ano
FROM eq LEFT JOIN counts c ON c.equipamento = eq.equi_cd_equipamento
