-- Latest version per non-NULL equipment key in the feed.
SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY equi_cd_equipamento ORDER BY equi_df_atualizacao_ods DESC NULLS LAST, equi_cd_equipamento DESC NULLS LAST, equi_tx_descricao DESC NULLS LAST, equi_cd_tag DESC NULLS LAST, equi_cd_categoria DESC NULLS LAST, equi_nm_fabricante DESC NULLS LAST, equi_cd_modelo DESC NULLS LAST, equi_cd_numero_serie DESC NULLS LAST, loin_nm_local_instalacao DESC NULLS LAST, equi_dt_inicio_validade DESC NULLS LAST, equi_in_status DESC NULLS LAST) AS rn__
FROM equipment WHERE equi_cd_equipamento IS NOT NULL) WHERE rn__ = 1
