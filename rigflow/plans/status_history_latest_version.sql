-- Latest loaded version of each status change (object key without spaces).
SELECT * EXCLUDE (rn__) FROM (
  SELECT replace(hiso_cd_objeto, ' ', '') AS objeto, *,
         row_number() OVER (PARTITION BY replace(hiso_cd_objeto, ' ', ''), hiso_qn_modificacao_status, hiso_cd_status_objeto
                            ORDER BY hiso_df_atualizacao_ods DESC NULLS LAST, hiso_cd_objeto DESC NULLS LAST, hiso_cd_status_objeto DESC NULLS LAST, hiso_qn_modificacao_status DESC NULLS LAST, hiso_in_tipo_status_objeto DESC NULLS LAST, hiso_tx_breve_status DESC NULLS LAST, hiso_tx_completo_status DESC NULLS LAST, hiso_cd_usuario_modificacao DESC NULLS LAST, hiso_dt_modificacao_status DESC NULLS LAST, hiso_cd_transacao_sap DESC NULLS LAST, hiso_in_status_inativo DESC NULLS LAST, hiso_in_tipo_modificacao DESC NULLS LAST, hiso_cd_tipo_objeto_text_longo DESC NULLS LAST, hiso_df_atualizacao_staging DESC NULLS LAST) AS rn__
  FROM status_history) WHERE rn__ = 1
