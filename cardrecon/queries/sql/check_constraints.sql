SELECT 'gross_negative' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (valor_bruto_venda < 0) AS violation_count
FROM transacoes
UNION ALL
SELECT 'net_negative', count(*), count(*) FILTER (valor_liquido_venda < 0) FROM transacoes
UNION ALL
SELECT 'sale_year', count(*), count(*) FILTER (year(data_transacao) < 2000) FROM transacoes
UNION ALL
SELECT 'net_mismatch', count(*),
    count(*) FILTER (valor_bruto_venda - valor_desconto <> valor_liquido_venda)
FROM transacoes
UNION ALL
SELECT 'sale_time', count(*),
    count(*) FILTER (horario_transacao NOT SIMILAR TO '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
FROM transacoes
UNION ALL
SELECT 'cnpj_form', count(*), count(*) FILTER (cnpj_ec_pagamento NOT SIMILAR TO '[0-9]{14}')
FROM loja
UNION ALL
SELECT 'store_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY identificacao_loja) AS n FROM loja)
UNION ALL
SELECT 'product_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY codigo_produto) AS n FROM produto)
UNION ALL
SELECT 'file_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY nome_arquivo) AS n FROM controle_arquivos)
UNION ALL
SELECT 'ledger_status', count(*),
    count(*) FILTER (status_processamento NOT IN ('SUCESSO', 'ERRO', 'PROCESSANDO'))
FROM controle_arquivos
