-- Each EXTRATO file with the first reason to reject it, null if there is none.
-- uses: extrato_envelopes, extrato_cut
SELECT file_name,
    IF(data_geracao SIMILAR TO '[0-9]{8}' AND data_geracao[:4] <> '0000',
       try_strptime(data_geracao, '%Y%m%d')::DATE, NULL) AS header_date,
    CASE WHEN verdict <> 'ok' THEN verdict
         WHEN header_date IS NULL THEN 'header_date'
         WHEN details IS NULL THEN 'no_details'
         WHEN bad_details > 0 THEN 'fields'
         WHEN first_sale < '2000' THEN 'sale_year'
         WHEN has_doubtful_store THEN 'new_store' END AS reason,
    coalesce(details, 0) AS detail_count,
    coalesce(bad_details, 0) AS bad_detail_count
FROM extrato_envelopes
LEFT JOIN (
    SELECT file_name, count(*) AS details, count(*) FILTER (NOT is_valid) AS bad_details,
        min(texts['data_transacao']) AS first_sale
    FROM extrato_cut
    GROUP BY file_name) USING (file_name)
LEFT JOIN (
    SELECT DISTINCT file_name, true AS has_doubtful_store
    FROM extrato_cut
    WHERE texts['identificacao_loja'] NOT IN (SELECT identificacao_loja FROM loja)
    GROUP BY file_name, texts['identificacao_loja']
    HAVING NOT bool_and(texts['cnpj_ec_pagamento'] SIMILAR TO '[0-9]+')
        OR count(DISTINCT (texts['codigo_ec_venda'], texts['codigo_ec_pagamento'],
                           texts['cnpj_ec_pagamento'])) > 1) USING (file_name)
