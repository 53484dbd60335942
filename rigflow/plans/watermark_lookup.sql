-- Bookmark per control name.
SELECT nome_tabela, max(ultima_atualizacao) AS ultima_atualizacao, count(*) AS n_linhas
FROM load_control GROUP BY nome_tabela
