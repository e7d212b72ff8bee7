SELECT DISTINCT codigo_produto, nsu_host_transacao, valor_bruto_venda, valor_liquido_venda
FROM transacoes JOIN produto USING (codigo_produto)
