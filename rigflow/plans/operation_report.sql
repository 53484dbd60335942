-- Operations report: the operation columns unchanged.
SELECT ordem, sequencia_criacao_oper, operacao, sub_operacao, ct, chave_controle, texto_operacao,
  executantes, duracao, unidade_duracao, status_sistema_operacao, status_usuario_operacao, trabalho,
  trabalho_real, cod_restricao_inicio, restricao_inicio, cod_restricao_fim, restricao_fim,
  numero_objeto_operacao, confirmacao, qtde_apropriacoes, data_inicio, data_fim,
  data_hora_atualizacao_staging, data_hora_atualizacao_ods
FROM order_operations
