-- uses: newest_reports
SELECT date_trunc('month', data_lancamento)::DATE AS mes, codigo_bandeira,
    count(*) AS instalment_count, sum(net)::DECIMAL(25,2) AS net_due,
    sum(valor_liquido_antecipado)::DECIMAL(25,2) AS net_received,
    sum(valor_tx_antecipacao)::DECIMAL(25,2) AS early_cost,
    100 * early_cost / nullif(net_due, 0) AS cost_percent,
    avg(data_vencimento_original - data_lancamento) AS mean_days_early
FROM newest_reports
WHERE tipo_lancamento = 'Liquidação Antecipada'
GROUP BY mes, codigo_bandeira
