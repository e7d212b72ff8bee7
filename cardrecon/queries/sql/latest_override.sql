-- uses: winning_overrides
SELECT nsu, parcela, entry_count, data_antecipacao, valor_antecipado FROM winning_overrides
