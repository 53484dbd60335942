-- Every distinct text line of a scoped object (spaces ignored), whatever its load time.
SELECT DISTINCT t.* FROM long_text t
WHERE replace(t.telo_cd_objeto, ' ', '') IN (SELECT objeto_sem_espaco FROM ({scoped_zr_measures}) s)
