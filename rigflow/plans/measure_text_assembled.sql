-- Full text per object and text type from the latest version of each line, in line order.
SELECT objeto, telo_cd_tipo_texto,
       string_agg(coalesce(telo_tx_linha, ''), chr(10) ORDER BY telo_qn_linha) AS texto,
       count(*) AS n_linhas, max(telo_df_atualizacao_ods) AS ultima_carga
FROM (
  SELECT replace(telo_cd_objeto, ' ', '') AS objeto, telo_cd_tipo_texto, telo_qn_linha, telo_tx_linha,
         telo_df_atualizacao_ods,
         row_number() OVER (PARTITION BY replace(telo_cd_objeto, ' ', ''), telo_cd_tipo_texto, telo_qn_linha
                            ORDER BY telo_df_atualizacao_ods DESC NULLS LAST, telo_tx_linha DESC NULLS LAST) AS rn__
  FROM long_text) WHERE rn__ = 1
GROUP BY objeto, telo_cd_tipo_texto
