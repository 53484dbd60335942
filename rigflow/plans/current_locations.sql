-- Current version of each functional location.
SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY loin_nm_local_instalacao ORDER BY loin_df_atualizacao_ods DESC NULLS LAST, loin_nm_local_instalacao DESC NULLS LAST, loin_tx_descricao DESC NULLS LAST, loin_cd_local_superior DESC NULLS LAST, loin_cd_categoria DESC NULLS LAST, loin_cd_centro_planejamento DESC NULLS LAST, loin_in_status DESC NULLS LAST, loin_df_atualizacao_staging DESC NULLS LAST) AS rn__ FROM func_locations) WHERE rn__ = 1
