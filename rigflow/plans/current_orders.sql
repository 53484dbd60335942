-- Current version of each non-NULL work order.
SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY ordem ORDER BY data_hora_atualizacao_ods DESC NULLS LAST, ordem DESC NULLS LAST, tipo_ordem DESC NULLS LAST, gpm_ordem DESC NULLS LAST, centro_planejamento DESC NULLS LAST, tam DESC NULLS LAST, cpo DESC NULLS LAST, status_sistema_ordem DESC NULLS LAST, status_usuario_ordem DESC NULLS LAST, local_instalacao DESC NULLS LAST, ct_responsavel DESC NULLS LAST, centro_ct_responsavel DESC NULLS LAST, data_base_fim DESC NULLS LAST, data_base_inicio DESC NULLS LAST, data_ente DESC NULLS LAST, data_ence DESC NULLS LAST, data_inicio_real DESC NULLS LAST, data_fim_real DESC NULLS LAST, data_hora_atualizacao_staging DESC NULLS LAST) AS rn__ FROM work_orders WHERE ordem IS NOT NULL) WHERE rn__ = 1
