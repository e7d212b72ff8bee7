-- uses: expected_deposits
SELECT * FROM expected_deposits
