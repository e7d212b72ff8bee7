-- uses: tricard_accepted
SELECT *,
    (open_net - lag(open_net) OVER (PARTITION BY numero_pv ORDER BY snapshot_date))::DECIMAL(25,2)
        AS net_change
FROM (
    SELECT texts['numero_pv'] AS numero_pv, header_date AS snapshot_date, count(*) AS balance_count,
        sum(amounts['valor_liquido'])::DECIMAL(25,2) AS open_net,
        sum(IF(dates['data_vencimento'] <= header_date + 30, amounts['valor_liquido'], 0))
            ::DECIMAL(25,2) AS due_30_net
    FROM tricard_accepted
    WHERE kind = 'SALDO' AND header_date IS NOT NULL
    GROUP BY ALL)
