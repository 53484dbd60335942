-- Current work orders per platform and stage.
WITH r AS ({current_work_order_report})
SELECT cod_plat, sit_ordem, count(*) AS n_ordens,
       count(*) FILTER (WHERE aber = 1) AS n_aber, count(*) FILTER (WHERE lib = 1) AS n_lib,
       count(*) FILTER (WHERE lib_cnpa = 1) AS n_lib_cnpa, count(*) FILTER (WHERE lib_conf = 1) AS n_lib_conf,
       count(*) FILTER (WHERE ente = 1) AS n_ente, count(*) FILTER (WHERE ence = 1) AS n_ence
FROM r GROUP BY cod_plat, sit_ordem
