-- uses: newest_sales, proposed_rates
SELECT nsu, identificacao_loja, codigo_produto, tipo_parcelamento,
    sale_fee::DECIMAL(25,2) AS actual_fee,
    round(valor_bruto_venda::DECIMAL(25,2) * rate * 0.01, 2)::DECIMAL(25,2) AS card_fee,
    (actual_fee - card_fee)::DECIMAL(25,2) AS excess_fee
FROM newest_sales JOIN proposed_rates USING (codigo_produto, tipo_parcelamento)
WHERE excess_fee >= 0.02
