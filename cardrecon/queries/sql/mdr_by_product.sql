SELECT codigo_produto, descricao, count(*) AS total_transacoes,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS valor_total,
    sum(valor_liquido_venda)::DECIMAL(25,2) AS valor_liquido,
    (valor_total - valor_liquido)::DECIMAL(25,2) AS mdr_nominal,
    100 * mdr_nominal / nullif(valor_total, 0) AS mdr_percentual,
    row_number() OVER (ORDER BY mdr_nominal DESC, codigo_produto)::INT AS fee_rank
FROM (
    SELECT DISTINCT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, codigo_produto
    FROM transacoes)
JOIN produto USING (codigo_produto)
GROUP BY codigo_produto, descricao
