-- The hand-entered early payment that counts for each key.
SELECT *, count(*) OVER (PARTITION BY nsu, parcela) AS entry_count
FROM antecipacao_override
QUALIFY 1 = row_number() OVER (
    PARTITION BY nsu, parcela
    ORDER BY data_antecipacao DESC NULLS FIRST, valor_antecipado DESC NULLS LAST)
