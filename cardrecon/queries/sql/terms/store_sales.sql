-- Distinct sales with their store.
-- uses: reports
SELECT DISTINCT nsu, data_transacao, identificacao_loja, codigo_produto, valor_bruto_venda,
    sale_fee, sale_month
FROM reports
