-- Location target after a generic upsert that reads 'Null' as missing.
WITH s AS (SELECT nullif(loin_nm_local_instalacao, 'Null') AS loin_nm_local_instalacao, nullif(loin_tx_descricao, 'Null') AS loin_tx_descricao, nullif(loin_cd_local_superior, 'Null') AS loin_cd_local_superior, nullif(loin_cd_categoria, 'Null') AS loin_cd_categoria, nullif(loin_cd_centro_planejamento, 'Null') AS loin_cd_centro_planejamento, nullif(loin_in_status, 'Null') AS loin_in_status, loin_df_atualizacao_staging, loin_df_atualizacao_ods FROM func_locations),
k AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY loin_nm_local_instalacao ORDER BY loin_df_atualizacao_ods DESC NULLS LAST, loin_nm_local_instalacao DESC NULLS LAST, loin_tx_descricao DESC NULLS LAST, loin_cd_local_superior DESC NULLS LAST, loin_cd_categoria DESC NULLS LAST, loin_cd_centro_planejamento DESC NULLS LAST, loin_in_status DESC NULLS LAST, loin_df_atualizacao_staging DESC NULLS LAST) AS rn__
      FROM s WHERE loin_nm_local_instalacao IS NOT NULL) WHERE rn__ = 1)
SELECT CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_nm_local_instalacao ELSE t.loin_nm_local_instalacao END AS loin_nm_local_instalacao, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_tx_descricao ELSE t.loin_tx_descricao END AS loin_tx_descricao, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_local_superior ELSE t.loin_cd_local_superior END AS loin_cd_local_superior, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_categoria ELSE t.loin_cd_categoria END AS loin_cd_categoria, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_cd_centro_planejamento ELSE t.loin_cd_centro_planejamento END AS loin_cd_centro_planejamento, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_in_status ELSE t.loin_in_status END AS loin_in_status, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_df_atualizacao_staging ELSE t.loin_df_atualizacao_staging END AS loin_df_atualizacao_staging, CASE WHEN k.loin_nm_local_instalacao IS NOT NULL THEN k.loin_df_atualizacao_ods ELSE t.loin_df_atualizacao_ods END AS loin_df_atualizacao_ods
FROM func_locations_target t FULL OUTER JOIN k ON t.loin_nm_local_instalacao = k.loin_nm_local_instalacao
