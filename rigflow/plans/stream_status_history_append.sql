-- Every distinct history row of a scoped object, whatever its load time.
SELECT DISTINCT h.* FROM status_history h
WHERE h.hiso_cd_objeto IN (SELECT objeto_sem_espaco FROM ({scoped_zr_measures}) s)
