-- uses: store_sales
SELECT mes,
    row_number() OVER (PARTITION BY mes ORDER BY sum(fee) DESC, identificacao_loja)::INT
        AS fee_rank,
    identificacao_loja, sum(gross)::DECIMAL(25,2) AS valor_total,
    sum(fee)::DECIMAL(25,2) AS mdr_nominal,
    100 * mdr_nominal / nullif(valor_total, 0) AS mdr_percentual,
    first(codigo_produto ORDER BY fee DESC, codigo_produto) AS top_product
FROM (
    SELECT sale_month AS mes, identificacao_loja, codigo_produto, sum(valor_bruto_venda) AS gross,
        sum(sale_fee) AS fee
    FROM store_sales
    GROUP BY ALL)
GROUP BY mes, identificacao_loja
QUALIFY fee_rank <= 10
