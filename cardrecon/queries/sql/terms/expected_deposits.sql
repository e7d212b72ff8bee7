-- What the newest reports say was settled normally on each day.
-- uses: newest_reports
SELECT data_lancamento AS data_liquidacao, sum(net)::DECIMAL(25,2) AS total_liquido_esperado,
    count(*) AS qtd_parcelas
FROM newest_reports
WHERE tipo_lancamento = 'Liquidação Normal'
GROUP BY ALL
