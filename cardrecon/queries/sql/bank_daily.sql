-- uses: bank_days
SELECT * FROM bank_days
