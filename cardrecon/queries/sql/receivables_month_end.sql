-- uses: reports
SELECT month_end, identificacao_loja, count(*) AS instalment_count,
    sum(net)::DECIMAL(25,2) AS open_net,
    sum(IF(data_lancamento < month_end, net, 0))::DECIMAL(25,2) AS overdue_net
FROM (
    FROM (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS month_end FROM range(18) t(n))
    JOIN reports ON created_at::DATE <= month_end
    QUALIFY version = max(version) OVER (PARTITION BY month_end, nsu, parcela))
WHERE tipo_lancamento = 'Previsão'
GROUP BY ALL
