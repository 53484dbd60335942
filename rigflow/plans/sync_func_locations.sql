-- Location target after one sync run.
WITH k AS (SELECT * EXCLUDE (acao) FROM ({func_location_change_set}) c)
SELECT CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_nm_local_instalacao ELSE t.loin_nm_local_instalacao END AS loin_nm_local_instalacao, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_tx_descricao ELSE t.loin_tx_descricao END AS loin_tx_descricao, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_local_superior ELSE t.loin_cd_local_superior END AS loin_cd_local_superior, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_categoria ELSE t.loin_cd_categoria END AS loin_cd_categoria, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_centro_planejamento ELSE t.loin_cd_centro_planejamento END AS loin_cd_centro_planejamento, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_in_status ELSE t.loin_in_status END AS loin_in_status, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_df_atualizacao_staging ELSE t.loin_df_atualizacao_staging END AS loin_df_atualizacao_staging, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_df_atualizacao_ods ELSE t.loin_df_atualizacao_ods END AS loin_df_atualizacao_ods
FROM func_locations_target t FULL OUTER JOIN k ON t.loin_nm_local_instalacao = k.loin_nm_local_instalacao
