-- Pending measures past their due date at 2026-01-01.
SELECT numero_objeto, nota, cod_plat, sit_medida, dt_venc,
  CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(dt_venc)) / 86400000000.0) AS INTEGER) AS dias_atraso
FROM ({measure_summary}) s WHERE pend = 1 AND dt_venc < TIMESTAMP '2026-01-01 00:00:00'
