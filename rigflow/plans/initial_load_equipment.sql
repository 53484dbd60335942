-- Equipment target after a full reload.
WITH k AS (SELECT * EXCLUDE (acao) FROM ({initial_change_set}) c)
SELECT CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_cd_equipamento ELSE t.equi_cd_equipamento END AS equi_cd_equipamento, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_tx_descricao ELSE t.equi_tx_descricao END AS equi_tx_descricao, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_cd_tag ELSE t.equi_cd_tag END AS equi_cd_tag, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_cd_categoria ELSE t.equi_cd_categoria END AS equi_cd_categoria, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_nm_fabricante ELSE t.equi_nm_fabricante END AS equi_nm_fabricante, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_cd_modelo ELSE t.equi_cd_modelo END AS equi_cd_modelo, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_cd_numero_serie ELSE t.equi_cd_numero_serie END AS equi_cd_numero_serie, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.loin_nm_local_instalacao ELSE t.loin_nm_local_instalacao END AS loin_nm_local_instalacao, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_dt_inicio_validade ELSE t.equi_dt_inicio_validade END AS equi_dt_inicio_validade, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_in_status ELSE t.equi_in_status END AS equi_in_status, CASE WHEN k.equi_cd_equipamento IS NOT NULL THEN k.equi_df_atualizacao_ods ELSE t.equi_df_atualizacao_ods END AS equi_df_atualizacao_ods
FROM equipment_target t FULL OUTER JOIN k ON t.equi_cd_equipamento = k.equi_cd_equipamento
