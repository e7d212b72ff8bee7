-- With `loja` emptied every store is new, so that rule is applied here to all stores.
-- uses: opened_files, accepted_reports, tricard_accepted
WITH facts AS (
    FROM accepted_reports
    WHERE file_name NOT IN (
        SELECT file_name FROM accepted_reports
        GROUP BY file_name, identificacao_loja
        HAVING NOT bool_and(cnpj_ec_pagamento SIMILAR TO '[0-9]+')
            OR count(DISTINCT (codigo_ec_venda, codigo_ec_pagamento, cnpj_ec_pagamento)) > 1))
SELECT 'controle_arquivos' AS table_name, count(family) AS row_count FROM opened_files
UNION ALL SELECT 'transacoes', count(*) FROM facts
UNION ALL SELECT 'tempo', count(DISTINCT data_transacao) FROM facts
UNION ALL SELECT 'loja', count(DISTINCT identificacao_loja) FROM facts
UNION ALL SELECT 'produto', count(DISTINCT codigo_produto) FROM facts
UNION ALL SELECT 'pagamento', count(DISTINCT codigo_bandeira) FROM facts
UNION ALL SELECT 'tricard_vendas', count(*) FROM tricard_accepted WHERE kind = 'VENDA'
UNION ALL SELECT 'tricard_financeiro', count(*) FROM tricard_accepted WHERE kind = 'FINANCEIRO'
UNION ALL SELECT 'tricard_saldos', count(*) FROM tricard_accepted WHERE kind = 'SALDO'
