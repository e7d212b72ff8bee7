-- uses: accepted_reports
SELECT identificacao_loja, stated.codigo_ec_venda, stated.codigo_ec_pagamento,
    stated.cnpj_ec_pagamento, count(*) AS detail_count, min(data_geracao) AS first_seen,
    max(data_geracao) AS last_seen
FROM accepted_reports AS stated JOIN loja USING (identificacao_loja)
WHERE stated.codigo_ec_venda <> loja.codigo_ec_venda
    OR stated.codigo_ec_pagamento <> loja.codigo_ec_pagamento
    OR stated.cnpj_ec_pagamento <> loja.cnpj_ec_pagamento
GROUP BY ALL
