-- The appended history rows with every missing text written as ''.
SELECT coalesce(hiso_cd_objeto, '') AS hiso_cd_objeto, coalesce(hiso_cd_status_objeto, '') AS hiso_cd_status_objeto,
  hiso_qn_modificacao_status, coalesce(hiso_in_tipo_status_objeto, '') AS hiso_in_tipo_status_objeto,
  coalesce(hiso_tx_breve_status, '') AS hiso_tx_breve_status, coalesce(hiso_tx_completo_status, '') AS hiso_tx_completo_status,
  coalesce(hiso_cd_usuario_modificacao, '') AS hiso_cd_usuario_modificacao, hiso_dt_modificacao_status,
  coalesce(hiso_cd_transacao_sap, '') AS hiso_cd_transacao_sap, coalesce(hiso_in_status_inativo, '') AS hiso_in_status_inativo,
  coalesce(hiso_in_tipo_modificacao, '') AS hiso_in_tipo_modificacao,
  coalesce(hiso_cd_tipo_objeto_text_longo, '') AS hiso_cd_tipo_objeto_text_longo,
  hiso_df_atualizacao_staging, hiso_df_atualizacao_ods
FROM ({sync_status_history}) s
