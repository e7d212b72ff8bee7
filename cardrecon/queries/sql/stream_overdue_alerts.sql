-- uses: reports, newest_forecasts
SELECT nsu, parcela, identificacao_loja, data_lancamento AS due_date, closed_at
FROM newest_forecasts
LEFT JOIN (
    SELECT nsu, parcela, min(created_at) AS closed_at
    FROM reports
    WHERE tipo_lancamento IN ('Liquidação Normal', 'Liquidação Antecipada')
    GROUP BY ALL) USING (nsu, parcela)
WHERE data_lancamento + 7 < DATE '2025-06-30'
    AND (closed_at IS NULL OR closed_at::DATE > data_lancamento + 7)
