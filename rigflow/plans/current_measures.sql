-- Current version of each measure object.
SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY numero_objeto ORDER BY data_hora_atualizacao_ods DESC NULLS LAST, numero_nota DESC NULLS LAST, numero_interno_medida DESC NULLS LAST, numero_medida DESC NULLS LAST, numero_interno_parte DESC NULLS LAST, codigo_code_medida DESC NULLS LAST, texto_breve_medida DESC NULLS LAST, texto_status_sistema DESC NULLS LAST, texto_status_usuario DESC NULLS LAST, numero_objeto DESC NULLS LAST, codigo_parceiro_funcao DESC NULLS LAST, codigo_parceiro_responsavel DESC NULLS LAST, codigo_catalogo_medida DESC NULLS LAST, indicador_marcacao_eliminacao DESC NULLS LAST, numero_ordem_manuntecao DESC NULLS LAST, codigo_centro_sap_localizacao DESC NULLS LAST, codigo_localizacao DESC NULLS LAST, indicador_existe_texto_longo DESC NULLS LAST, codigo_usuario_criacao DESC NULLS LAST, data_criacao DESC NULLS LAST, codigo_usuario_modificacao DESC NULLS LAST, data_modificacao DESC NULLS LAST, data_conclusao_planejada DESC NULLS LAST, codigo_usuario_conclusao DESC NULLS LAST, data_conclusao DESC NULLS LAST, codigo_grupo_code_medida DESC NULLS LAST, data_inicio_planejada DESC NULLS LAST, data_hora_atualizacao_staging DESC NULLS LAST) AS rn__ FROM measures) WHERE rn__ = 1
