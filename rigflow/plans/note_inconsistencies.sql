-- Current non-ZR notes with contradictory status and order, one row per flag.
WITH r AS ({current_notification_report})
SELECT nota_nr, 'INC1' AS inconsistencia, status, ordem, cod_plat FROM r WHERE inc1 = 1
UNION ALL SELECT nota_nr, 'INC2', status, ordem, cod_plat FROM r WHERE inc2 = 1
UNION ALL SELECT nota_nr, 'INC3', status, ordem, cod_plat FROM r WHERE inc3 = 1
