-- Measure report rows whose stage and flags disagree, one row per conflict.
WITH r AS ({measure_report})
SELECT nota_nr, status, sit_medida, 'ssuc_pendente' AS conflito FROM r WHERE sit_medida = '7 - SSUC' AND pend = 1
UNION ALL SELECT nota_nr, status, sit_medida, 'quitada_sem_quit' FROM r WHERE sit_medida = '5 - QUITADA/ENCERADA' AND quit = 0
UNION ALL SELECT nota_nr, status, sit_medida, 'eliminada_sem_canc' FROM r WHERE sit_medida = '6 - ELIMINADA' AND canc = 0
UNION ALL SELECT nota_nr, status, sit_medida, 'status_sem_estagio' FROM r WHERE sit_medida = 'Verificar' AND rtrim(status) <> ''
