-- Current measures whose criticality code holds none of A-D.
SELECT numero_objeto, codigo_code_medida
FROM ({current_measures}) m
WHERE codigo_code_medida IS NOT NULL
  AND strpos(upper(codigo_code_medida), 'A') = 0 AND strpos(upper(codigo_code_medida), 'B') = 0
  AND strpos(upper(codigo_code_medida), 'C') = 0 AND strpos(upper(codigo_code_medida), 'D') = 0
