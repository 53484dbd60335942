-- Share of closed measures with a due date that closed by it.
SELECT cod_plat, count(*) AS n_avaliadas, count(*) FILTER (WHERE dt_encerramento <= dt_venc) AS n_no_prazo,
       count(*) FILTER (WHERE dt_encerramento <= dt_venc) * 1.0 / count(*) AS taxa
FROM ({measure_summary}) s WHERE dt_venc IS NOT NULL AND dt_encerramento IS NOT NULL GROUP BY cod_plat
