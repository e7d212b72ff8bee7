-- uses: accepted_reports
SELECT identificacao_loja, codigo_ec_venda, codigo_ec_pagamento, cnpj_ec_pagamento,
    file_name AS source_file
FROM accepted_reports ANTI JOIN loja USING (identificacao_loja)
QUALIFY 1 = row_number() OVER (PARTITION BY identificacao_loja ORDER BY data_geracao, file_name)
UNION ALL
SELECT identificacao_loja, codigo_ec_venda, codigo_ec_pagamento, cnpj_ec_pagamento, NULL FROM loja
