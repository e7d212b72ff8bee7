-- uses: bank_days, expected_deposits
SELECT * FROM bank_days ANTI JOIN expected_deposits ON bank_date = data_liquidacao
