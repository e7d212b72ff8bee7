WITH RECURSIVE links AS (
    SELECT identificacao_loja AS store, [cnpj_ec_pagamento] AS link
    FROM loja WHERE cnpj_ec_pagamento <> ''
    UNION
    SELECT identificacao_loja, [banco, agencia, conta]
    FROM transacoes WHERE banco <> '' AND agencia <> '' AND conta <> ''
), stores AS (
    SELECT identificacao_loja AS store, count(line_no) AS reports
    FROM (SELECT DISTINCT identificacao_loja FROM loja)
    FULL JOIN transacoes USING (identificacao_loja)
    GROUP BY ALL
), reaches(origin, store) AS (
    SELECT store, store FROM stores
    UNION
    SELECT origin, there.store
    FROM reaches JOIN links AS here USING (store) JOIN links AS there USING (link)
)
SELECT origin AS identificacao_loja, min(store) AS group_id, count(*) AS store_count,
    sum(reports)::BIGINT AS report_count
FROM reaches JOIN stores USING (store)
GROUP BY origin
