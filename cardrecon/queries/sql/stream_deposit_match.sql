-- uses: matched_deposits
SELECT * EXCLUDE (extrato_id, diferenca) FROM matched_deposits
