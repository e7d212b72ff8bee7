-- uses: matched_deposits
SELECT min(data_liquidacao) AS first_date, max(data_liquidacao) AS last_date,
    count(*) AS day_count, sum(total_liquido_esperado)::DECIMAL(25,2) AS expected_total,
    coalesce(sum(valor_extrato), 0)::DECIMAL(25,2) AS received_total,
    (expected_total - received_total)::DECIMAL(25,2) AS shortfall,
    abs(shortfall) < 0.02 AS evens_out
FROM (
    SELECT *, row_number() OVER (ORDER BY data_liquidacao)
        - row_number() OVER (PARTITION BY match_status = 'ok' ORDER BY data_liquidacao) AS stretch
    FROM matched_deposits)
WHERE match_status <> 'ok'
GROUP BY stretch
