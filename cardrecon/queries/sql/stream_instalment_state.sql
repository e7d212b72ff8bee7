-- uses: reports
SELECT nsu, parcela, arg_max(tipo_lancamento, version) AS portal_last_status,
    max(created_at) AS portal_last_status_at,
    arg_max(data_lancamento, version) AS data_lancamento, arg_max(net, version) AS valor_liquido,
    arg_max(reports.data_lancamento, version) FILTER (tipo_lancamento = 'Previsão')
        AS data_prevista_pagamento,
    count(*) AS report_count
FROM reports
GROUP BY nsu, parcela
