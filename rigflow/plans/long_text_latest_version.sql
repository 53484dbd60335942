-- Latest loaded version of each text line, keys normalised.
SELECT telo_cd_tabela_sap, telo_cd_tipo_texto, telo_cd_objeto, telo_qn_linha, telo_tx_linha,
       telo_df_atualizacao_staging, telo_df_atualizacao_ods
FROM (
  SELECT trim(telo_cd_tabela_sap) AS telo_cd_tabela_sap, telo_cd_tipo_texto,
         replace(telo_cd_objeto, ' ', '') AS telo_cd_objeto, telo_qn_linha, telo_tx_linha,
         telo_df_atualizacao_staging, telo_df_atualizacao_ods,
         row_number() OVER (PARTITION BY trim(telo_cd_tabela_sap), telo_cd_tipo_texto, replace(telo_cd_objeto, ' ', ''), telo_qn_linha
                            ORDER BY telo_df_atualizacao_ods DESC NULLS LAST, telo_tx_linha DESC NULLS LAST,
                                     telo_df_atualizacao_staging DESC NULLS LAST) AS rn__
  FROM long_text) WHERE rn__ = 1
