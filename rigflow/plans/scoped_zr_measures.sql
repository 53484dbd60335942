-- Measures of ZR notes on in-scope platforms, one row per object and platform.
SELECT DISTINCT m.numero_objeto, p.cod_plat, replace(m.numero_objeto, ' ', '') AS objeto_sem_espaco
FROM measures m
JOIN notifications n ON m.numero_nota = n.nota AND n.tipo_nota = 'ZR'
JOIN platforms p ON p.em_escopo AND starts_with(n.local_instalacao, p.cod_plat)
