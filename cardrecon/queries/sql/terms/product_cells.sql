-- Distinct sales of known products per month, product and instalment type.
-- uses: reports
SELECT sale_month AS mes, codigo_produto, tipo_parcelamento, count(*) AS total_transacoes,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS volume_total,
    sum(sale_fee)::DECIMAL(25,2) AS mdr_atual
FROM (
    SELECT DISTINCT nsu, data_transacao, valor_bruto_venda, sale_fee, numero_total_parcelas,
        codigo_produto, sale_month, tipo_parcelamento
    FROM reports SEMI JOIN produto USING (codigo_produto))
GROUP BY ALL
