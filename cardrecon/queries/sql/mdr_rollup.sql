-- uses: store_sales
SELECT (5 - bit_count(grouping(ano, mes, cnpj_ec_pagamento, identificacao_loja,
        codigo_produto)))::INT AS level_no,
    ano, mes, cnpj_ec_pagamento, identificacao_loja, codigo_produto, count(*) AS total_transacoes,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS valor_total,
    sum(sale_fee)::DECIMAL(25,2) AS mdr_nominal,
    100 * mdr_nominal / nullif(valor_total, 0) AS mdr_percentual
FROM (
    SELECT store_sales.*, year(sale_month)::INT AS ano, month(sale_month)::INT AS mes,
        coalesce(cnpj_ec_pagamento, '') AS cnpj_ec_pagamento
    FROM store_sales LEFT JOIN loja USING (identificacao_loja))
GROUP BY ROLLUP (ano, mes, cnpj_ec_pagamento, identificacao_loja, codigo_produto)
HAVING count(*) > 0
