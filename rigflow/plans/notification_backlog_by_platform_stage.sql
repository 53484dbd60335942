-- Current non-ZR notes per platform and stage.
WITH r AS ({current_notification_report})
SELECT cod_plat, sit_notas, count(*) AS n_notas, count(*) FILTER (WHERE pend = 1) AS n_pend,
       count(*) FILTER (WHERE quit = 1) AS n_quit, count(*) FILTER (WHERE canc = 1) AS n_canc
FROM r GROUP BY cod_plat, sit_notas
