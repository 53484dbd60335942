-- The equipment update set rendered as text for a staging table.
SELECT CAST(equi_cd_equipamento AS VARCHAR) AS equi_cd_equipamento,
  CAST(equi_tx_descricao AS VARCHAR) AS equi_tx_descricao,
  CAST(equi_cd_tag AS VARCHAR) AS equi_cd_tag,
  CAST(equi_cd_categoria AS VARCHAR) AS equi_cd_categoria,
  CAST(equi_nm_fabricante AS VARCHAR) AS equi_nm_fabricante,
  CAST(equi_cd_modelo AS VARCHAR) AS equi_cd_modelo,
  CAST(equi_cd_numero_serie AS VARCHAR) AS equi_cd_numero_serie,
  CAST(loin_nm_local_instalacao AS VARCHAR) AS loin_nm_local_instalacao,
  CASE WHEN equi_dt_inicio_validade IS NULL THEN NULL ELSE strftime(equi_dt_inicio_validade, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(equi_dt_inicio_validade) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(equi_dt_inicio_validade) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS equi_dt_inicio_validade,
  CAST(equi_in_status AS VARCHAR) AS equi_in_status,
  CASE WHEN equi_df_atualizacao_ods IS NULL THEN NULL ELSE strftime(equi_df_atualizacao_ods, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(equi_df_atualizacao_ods) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(equi_df_atualizacao_ods) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS equi_df_atualizacao_ods
FROM ({equipment_change_set}) k WHERE acao = 'update'
