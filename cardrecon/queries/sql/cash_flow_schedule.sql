-- uses: open_instalments
SELECT identificacao_loja, data_lancamento AS due_date, count(*) AS instalment_count,
    sum(net)::DECIMAL(25,2) AS expected_net,
    sum(sum(net)) OVER (PARTITION BY identificacao_loja ORDER BY data_lancamento)::DECIMAL(25,2)
        AS running_net
FROM open_instalments
WHERE data_lancamento > DATE '2025-06-30'
GROUP BY identificacao_loja, data_lancamento
