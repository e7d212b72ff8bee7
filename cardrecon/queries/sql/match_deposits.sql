-- uses: matched_deposits
SELECT * FROM matched_deposits
