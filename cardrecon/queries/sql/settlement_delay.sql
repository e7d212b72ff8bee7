-- uses: newest_reports, newest_forecasts
SELECT mes, codigo_produto, count(*) AS instalment_count, count(*) FILTER (delay > 0) AS late_count,
    avg(delay) AS mean_delay, list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT date_trunc('month', paid.data_lancamento)::DATE AS mes, paid.codigo_produto,
        (paid.data_lancamento - forecast.data_lancamento)::INT AS delay
    FROM newest_reports AS paid JOIN newest_forecasts AS forecast USING (nsu, parcela)
    WHERE paid.tipo_lancamento = 'Liquidação Normal')
GROUP BY mes, codigo_produto
