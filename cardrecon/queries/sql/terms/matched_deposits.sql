-- Each expected deposit against that day's card credits.
-- uses: expected_deposits, bank_days
SELECT expected_deposits.*, extrato_id, valor_extrato,
    (total_liquido_esperado - valor_extrato)::DECIMAL(25,2) AS diferenca,
    CASE WHEN bank_date IS NULL THEN 'sem_extrato'
         WHEN abs(diferenca) < 0.02 THEN 'ok'
         ELSE 'divergente' END AS match_status
FROM expected_deposits LEFT JOIN bank_days ON bank_date = data_liquidacao
