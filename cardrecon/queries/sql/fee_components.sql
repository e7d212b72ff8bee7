-- uses: newest_sales
SELECT sale_month AS mes, codigo_produto, sum(valor_bruto_venda)::DECIMAL(25,2) AS valor_total,
    sum(valor_desconto)::DECIMAL(25,2) AS stated_fee,
    sum(valor_tx_interchange_tarifa)::DECIMAL(25,2) AS interchange,
    sum(valor_tx_administracao)::DECIMAL(25,2) AS acquirer_margin,
    (stated_fee - interchange - acquirer_margin)::DECIMAL(25,2) AS other,
    100 * acquirer_margin / nullif(valor_total, 0) AS margin_percent
FROM newest_sales
GROUP BY mes, codigo_produto
