-- NULLs, blank strings and the text 'Null' per table and column.
SELECT 'platforms' AS tabela, 'cod_plat' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE cod_plat IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(cod_plat) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(cod_plat)) = 'null') AS BIGINT) AS n_sentinela FROM platforms
UNION ALL SELECT 'platforms' AS tabela, 'nome_plat' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE nome_plat IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(nome_plat) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(nome_plat)) = 'null') AS BIGINT) AS n_sentinela FROM platforms
UNION ALL SELECT 'platforms' AS tabela, 'tipo_unidade' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE tipo_unidade IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(tipo_unidade) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(tipo_unidade)) = 'null') AS BIGINT) AS n_sentinela FROM platforms
UNION ALL SELECT 'platforms' AS tabela, 'polo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE polo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(polo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(polo)) = 'null') AS BIGINT) AS n_sentinela FROM platforms
UNION ALL SELECT 'platforms' AS tabela, 'em_escopo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE em_escopo IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM platforms
UNION ALL SELECT 'load_control' AS tabela, 'nome_tabela' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE nome_tabela IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(nome_tabela) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(nome_tabela)) = 'null') AS BIGINT) AS n_sentinela FROM load_control
UNION ALL SELECT 'load_control' AS tabela, 'ultima_atualizacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ultima_atualizacao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM load_control
UNION ALL SELECT 'load_control' AS tabela, 'usuario' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE usuario IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(usuario) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(usuario)) = 'null') AS BIGINT) AS n_sentinela FROM load_control
UNION ALL SELECT 'notifications' AS tabela, 'nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(nota)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'tipo_nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE tipo_nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(tipo_nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(tipo_nota)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'texto_breve' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE texto_breve IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(texto_breve) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(texto_breve)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'status_sistema' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_sistema IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_sistema) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_sistema)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'status_usuario' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_usuario IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_usuario) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_usuario)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ordem)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'equipamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equipamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equipamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equipamento)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'autor_nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE autor_nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(autor_nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(autor_nota)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'data_criacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_criacao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'sala' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE sala IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(sala) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(sala)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'data_encerramento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_encerramento IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'chave_criador_nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE chave_criador_nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(chave_criador_nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(chave_criador_nota)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'gpm_nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE gpm_nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(gpm_nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(gpm_nota)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'centro_planejamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE centro_planejamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(centro_planejamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(centro_planejamento)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'ct_responsavel' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ct_responsavel IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ct_responsavel) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ct_responsavel)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'campo_selecao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE campo_selecao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(campo_selecao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(campo_selecao)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'data_ultima_modificacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_ultima_modificacao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'data_fim_desejado' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_fim_desejado IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'tipo_intervencao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE tipo_intervencao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(tipo_intervencao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(tipo_intervencao)) = 'null') AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'notifications' AS tabela, 'data_hora_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM notifications
UNION ALL SELECT 'measures' AS tabela, 'numero_nota' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_nota IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_nota) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_nota)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'numero_interno_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_interno_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_interno_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_interno_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'numero_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'numero_interno_parte' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_interno_parte IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_interno_parte) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_interno_parte)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_code_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_code_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_code_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_code_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'texto_breve_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE texto_breve_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(texto_breve_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(texto_breve_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'texto_status_sistema' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE texto_status_sistema IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(texto_status_sistema) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(texto_status_sistema)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'texto_status_usuario' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE texto_status_usuario IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(texto_status_usuario) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(texto_status_usuario)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'numero_objeto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_objeto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_objeto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_objeto)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_parceiro_funcao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_parceiro_funcao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_parceiro_funcao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_parceiro_funcao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_parceiro_responsavel' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_parceiro_responsavel IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_parceiro_responsavel) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_parceiro_responsavel)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_catalogo_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_catalogo_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_catalogo_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_catalogo_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'indicador_marcacao_eliminacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE indicador_marcacao_eliminacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(indicador_marcacao_eliminacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(indicador_marcacao_eliminacao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'numero_ordem_manuntecao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_ordem_manuntecao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_ordem_manuntecao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_ordem_manuntecao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_centro_sap_localizacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_centro_sap_localizacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_centro_sap_localizacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_centro_sap_localizacao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_localizacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_localizacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_localizacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_localizacao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'indicador_existe_texto_longo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE indicador_existe_texto_longo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(indicador_existe_texto_longo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(indicador_existe_texto_longo)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_usuario_criacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_usuario_criacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_usuario_criacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_usuario_criacao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_criacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_criacao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_usuario_modificacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_usuario_modificacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_usuario_modificacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_usuario_modificacao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_modificacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_modificacao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_conclusao_planejada' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_conclusao_planejada IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_usuario_conclusao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_usuario_conclusao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_usuario_conclusao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_usuario_conclusao)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_conclusao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_conclusao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'codigo_grupo_code_medida' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE codigo_grupo_code_medida IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(codigo_grupo_code_medida) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(codigo_grupo_code_medida)) = 'null') AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_inicio_planejada' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_inicio_planejada IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_hora_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'measures' AS tabela, 'data_hora_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM measures
UNION ALL SELECT 'status_history' AS tabela, 'hiso_cd_objeto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_cd_objeto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_cd_objeto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_cd_objeto)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_cd_status_objeto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_cd_status_objeto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_cd_status_objeto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_cd_status_objeto)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_qn_modificacao_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_qn_modificacao_status IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_in_tipo_status_objeto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_in_tipo_status_objeto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_in_tipo_status_objeto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_in_tipo_status_objeto)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_tx_breve_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_tx_breve_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_tx_breve_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_tx_breve_status)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_tx_completo_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_tx_completo_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_tx_completo_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_tx_completo_status)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_cd_usuario_modificacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_cd_usuario_modificacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_cd_usuario_modificacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_cd_usuario_modificacao)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_dt_modificacao_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_dt_modificacao_status IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_cd_transacao_sap' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_cd_transacao_sap IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_cd_transacao_sap) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_cd_transacao_sap)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_in_status_inativo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_in_status_inativo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_in_status_inativo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_in_status_inativo)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_in_tipo_modificacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_in_tipo_modificacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_in_tipo_modificacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_in_tipo_modificacao)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_cd_tipo_objeto_text_longo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_cd_tipo_objeto_text_longo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(hiso_cd_tipo_objeto_text_longo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(hiso_cd_tipo_objeto_text_longo)) = 'null') AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_df_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_df_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'status_history' AS tabela, 'hiso_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE hiso_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM status_history
UNION ALL SELECT 'long_text' AS tabela, 'telo_cd_tabela_sap' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_cd_tabela_sap IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(telo_cd_tabela_sap) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(telo_cd_tabela_sap)) = 'null') AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_cd_tipo_texto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_cd_tipo_texto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(telo_cd_tipo_texto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(telo_cd_tipo_texto)) = 'null') AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_cd_objeto' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_cd_objeto IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(telo_cd_objeto) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(telo_cd_objeto)) = 'null') AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_qn_linha' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_qn_linha IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_tx_linha' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_tx_linha IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(telo_tx_linha) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(telo_tx_linha)) = 'null') AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_df_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_df_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'long_text' AS tabela, 'telo_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE telo_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM long_text
UNION ALL SELECT 'work_orders' AS tabela, 'ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ordem)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'tipo_ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE tipo_ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(tipo_ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(tipo_ordem)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'gpm_ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE gpm_ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(gpm_ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(gpm_ordem)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'centro_planejamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE centro_planejamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(centro_planejamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(centro_planejamento)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'tam' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE tam IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(tam) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(tam)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'cpo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE cpo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(cpo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(cpo)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'status_sistema_ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_sistema_ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_sistema_ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_sistema_ordem)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'status_usuario_ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_usuario_ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_usuario_ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_usuario_ordem)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'ct_responsavel' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ct_responsavel IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ct_responsavel) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ct_responsavel)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'centro_ct_responsavel' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE centro_ct_responsavel IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(centro_ct_responsavel) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(centro_ct_responsavel)) = 'null') AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_base_fim' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_base_fim IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_base_inicio' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_base_inicio IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_ente' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_ente IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_ence' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_ence IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_inicio_real' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_inicio_real IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_fim_real' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_fim_real IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_hora_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'work_orders' AS tabela, 'data_hora_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM work_orders
UNION ALL SELECT 'order_operations' AS tabela, 'ordem' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ordem IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ordem) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ordem)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'sequencia_criacao_oper' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE sequencia_criacao_oper IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(sequencia_criacao_oper) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(sequencia_criacao_oper)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'sub_operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE sub_operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(sub_operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(sub_operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'ct' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE ct IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(ct) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(ct)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'chave_controle' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE chave_controle IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(chave_controle) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(chave_controle)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'texto_operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE texto_operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(texto_operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(texto_operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'executantes' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE executantes IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'duracao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE duracao IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'unidade_duracao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE unidade_duracao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(unidade_duracao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(unidade_duracao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'status_sistema_operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_sistema_operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_sistema_operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_sistema_operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'status_usuario_operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE status_usuario_operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(status_usuario_operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(status_usuario_operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'trabalho' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE trabalho IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'trabalho_real' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE trabalho_real IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'cod_restricao_inicio' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE cod_restricao_inicio IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(cod_restricao_inicio) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(cod_restricao_inicio)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'restricao_inicio' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE restricao_inicio IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'cod_restricao_fim' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE cod_restricao_fim IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(cod_restricao_fim) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(cod_restricao_fim)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'restricao_fim' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE restricao_fim IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'numero_objeto_operacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE numero_objeto_operacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(numero_objeto_operacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(numero_objeto_operacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'confirmacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE confirmacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(confirmacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(confirmacao)) = 'null') AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'qtde_apropriacoes' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE qtde_apropriacoes IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'data_inicio' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_inicio IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'data_fim' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_fim IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'data_hora_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'order_operations' AS tabela, 'data_hora_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE data_hora_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM order_operations
UNION ALL SELECT 'equipment' AS tabela, 'equi_cd_equipamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_equipamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_equipamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_equipamento)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_tx_descricao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_tx_descricao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_tx_descricao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_tx_descricao)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_cd_tag' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_tag IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_tag) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_tag)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_cd_categoria' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_categoria IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_categoria) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_categoria)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_nm_fabricante' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_nm_fabricante IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_nm_fabricante) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_nm_fabricante)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_cd_modelo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_modelo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_modelo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_modelo)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_cd_numero_serie' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_numero_serie IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_numero_serie) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_numero_serie)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'loin_nm_local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_nm_local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_nm_local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_nm_local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_dt_inicio_validade' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_dt_inicio_validade IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_in_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_in_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_in_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_in_status)) = 'null') AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment' AS tabela, 'equi_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM equipment
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_cd_equipamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_equipamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_equipamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_equipamento)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_tx_descricao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_tx_descricao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_tx_descricao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_tx_descricao)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_cd_tag' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_tag IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_tag) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_tag)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_cd_categoria' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_categoria IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_categoria) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_categoria)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_nm_fabricante' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_nm_fabricante IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_nm_fabricante) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_nm_fabricante)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_cd_modelo' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_modelo IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_modelo) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_modelo)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_cd_numero_serie' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_cd_numero_serie IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_cd_numero_serie) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_cd_numero_serie)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'loin_nm_local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_nm_local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_nm_local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_nm_local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_dt_inicio_validade' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_dt_inicio_validade IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_in_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_in_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(equi_in_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(equi_in_status)) = 'null') AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'equipment_target' AS tabela, 'equi_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE equi_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM equipment_target
UNION ALL SELECT 'func_locations' AS tabela, 'loin_nm_local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_nm_local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_nm_local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_nm_local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_tx_descricao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_tx_descricao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_tx_descricao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_tx_descricao)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_cd_local_superior' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_local_superior IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_local_superior) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_local_superior)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_cd_categoria' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_categoria IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_categoria) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_categoria)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_cd_centro_planejamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_centro_planejamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_centro_planejamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_centro_planejamento)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_in_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_in_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_in_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_in_status)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_df_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_df_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations' AS tabela, 'loin_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM func_locations
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_nm_local_instalacao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_nm_local_instalacao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_nm_local_instalacao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_nm_local_instalacao)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_tx_descricao' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_tx_descricao IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_tx_descricao) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_tx_descricao)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_cd_local_superior' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_local_superior IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_local_superior) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_local_superior)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_cd_categoria' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_categoria IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_categoria) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_categoria)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_cd_centro_planejamento' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_cd_centro_planejamento IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_cd_centro_planejamento) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_cd_centro_planejamento)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_in_status' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_in_status IS NULL) AS n_nulos, CAST(count(*) FILTER (WHERE trim(loin_in_status) = '') AS BIGINT) AS n_vazios, CAST(count(*) FILTER (WHERE lower(trim(loin_in_status)) = 'null') AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_df_atualizacao_staging' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_df_atualizacao_staging IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM func_locations_target
UNION ALL SELECT 'func_locations_target' AS tabela, 'loin_df_atualizacao_ods' AS coluna, count(*) AS n_linhas, count(*) FILTER (WHERE loin_df_atualizacao_ods IS NULL) AS n_nulos, CAST(0 AS BIGINT) AS n_vazios, CAST(0 AS BIGINT) AS n_sentinela FROM func_locations_target
