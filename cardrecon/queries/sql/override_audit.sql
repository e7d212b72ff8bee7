-- uses: winning_overrides, newest_reports
SELECT nsu, parcela, entry_count, data_antecipacao, valor_antecipado,
    tipo_lancamento AS portal_last_status,
    CASE WHEN nsu IS NULL OR parcela IS NULL THEN 'no_key'
         WHEN tipo_lancamento IS NULL THEN 'unknown'
         WHEN tipo_lancamento = 'Liquidação Antecipada' THEN 'confirmed'
         WHEN tipo_lancamento = 'Liquidação Normal' THEN 'also_settled'
         ELSE 'unconfirmed' END AS verdict
FROM winning_overrides LEFT JOIN newest_reports USING (nsu, parcela)
