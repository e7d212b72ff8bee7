-- uses: reports, expected_deposits, bank_days
WITH earlier AS (
    SELECT data_lancamento AS data_liquidacao, sum(net) AS total, count(*) AS n
    FROM (
        FROM reports WHERE created_at < DATE '2025-04-01'
        QUALIFY version = max(version) OVER (PARTITION BY nsu, parcela))
    WHERE tipo_lancamento = 'Liquidação Normal'
    GROUP BY ALL
), days AS (
    SELECT data_liquidacao, coalesce(total_liquido_esperado, total) AS final_total,
        coalesce(qtd_parcelas, n) AS final_count,
        IF(data_liquidacao >= DATE '2024-07-01', final_total, total) AS matched_total
    FROM earlier FULL JOIN expected_deposits USING (data_liquidacao)
)
SELECT data_liquidacao, final_total::DECIMAL(25,2) AS total_liquido_esperado,
    final_count AS qtd_parcelas, extrato_id, valor_extrato,
    (matched_total - valor_extrato)::DECIMAL(25,2) AS diferenca,
    CASE WHEN bank_date IS NULL THEN 'sem_extrato'
         WHEN abs(diferenca) < 0.02 THEN 'ok'
         ELSE 'divergente' END AS match_status
FROM days LEFT JOIN bank_days ON bank_date = data_liquidacao AND matched_total IS NOT NULL
