-- Current version of each note: latest load, ties to the greatest row.
SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY nota ORDER BY data_hora_atualizacao_ods DESC NULLS LAST, nota DESC NULLS LAST, tipo_nota DESC NULLS LAST, texto_breve DESC NULLS LAST, status_sistema DESC NULLS LAST, status_usuario DESC NULLS LAST, ordem DESC NULLS LAST, local_instalacao DESC NULLS LAST, equipamento DESC NULLS LAST, autor_nota DESC NULLS LAST, data_criacao DESC NULLS LAST, sala DESC NULLS LAST, data_encerramento DESC NULLS LAST, chave_criador_nota DESC NULLS LAST, gpm_nota DESC NULLS LAST, centro_planejamento DESC NULLS LAST, ct_responsavel DESC NULLS LAST, campo_selecao DESC NULLS LAST, data_ultima_modificacao DESC NULLS LAST, data_fim_desejado DESC NULLS LAST, tipo_intervencao DESC NULLS LAST) AS rn__ FROM notifications) WHERE rn__ = 1
