-- ZR notes x measures x long-text lines with each measure's milestone dates; keys compared as stored.
SELECT
  n.nota AS nota_nota, n.tipo_nota AS nota_tipo_nota, n.texto_breve AS nota_texto_breve,
  n.status_sistema AS nota_status_sistema, n.status_usuario AS nota_status_usuario,
  n.ordem AS nota_ordem, n.local_instalacao AS nota_local_instalacao,
  n.equipamento AS nota_equipamento, n.autor_nota AS nota_autor_nota,
  n.data_criacao AS nota_data_criacao, n.sala AS nota_sala,
  n.data_encerramento AS nota_data_encerramento,
  m.numero_nota AS medida_numero_nota, m.numero_interno_medida AS medida_numero_interno_medida,
  m.numero_medida AS medida_numero_medida, m.numero_interno_parte AS medida_numero_interno_parte,
  m.codigo_code_medida AS medida_codigo_code_medida, m.texto_breve_medida AS medida_texto_breve_medida,
  m.texto_status_sistema AS medida_texto_status_sistema,
  m.texto_status_usuario AS medida_texto_status_usuario, m.numero_objeto AS medida_numero_objeto,
  m.codigo_parceiro_funcao AS medida_codigo_parceiro_funcao,
  m.codigo_parceiro_responsavel AS medida_codigo_parceiro_responsavel,
  m.codigo_catalogo_medida AS medida_codigo_catalogo_medida,
  m.indicador_marcacao_eliminacao AS medida_indicador_marcacao_eliminacao,
  m.numero_ordem_manuntecao AS medida_numero_ordem_manuntecao,
  m.codigo_centro_sap_localizacao AS medida_codigo_centro_sap_localizacao,
  m.codigo_localizacao AS medida_codigo_localizacao,
  m.indicador_existe_texto_longo AS medida_indicador_existe_texto_longo,
  m.codigo_usuario_criacao AS medida_codigo_usuario_criacao, m.data_criacao AS medida_data_criacao,
  m.codigo_usuario_modificacao AS medida_codigo_usuario_modificacao,
  m.data_modificacao AS medida_data_modificacao,
  m.data_conclusao_planejada AS medida_data_conclusao_planejada,
  m.codigo_usuario_conclusao AS medida_codigo_usuario_conclusao,
  m.data_conclusao AS medida_data_conclusao,
  t.telo_cd_objeto AS txt_longo_telo_cd_objeto, t.telo_tx_linha AS txt_longo_telo_tx_linha,
  s.hiso_cd_objeto AS status_hiso_cd_objeto, s.ph AS status_ph, s.msuc AS status_msuc,
  s.elim AS status_elim, s.canc AS status_canc
FROM notifications n
LEFT JOIN measures m ON n.nota = m.numero_nota
LEFT JOIN long_text t ON m.numero_objeto = t.telo_cd_objeto
LEFT JOIN ({measure_milestones}) s ON s.hiso_cd_objeto = m.numero_objeto
WHERE upper(rtrim(n.tipo_nota)) = 'ZR'
