-- uses: newest_reports
SELECT nsu, arg_max(valor_liquido_venda, version) AS sale_net,
    arg_max(payment_count, version) AS instalments_expected, count(*) AS instalments_seen,
    sum(IF(tipo_lancamento = 'Liquidação Normal', net, 0))::DECIMAL(25,2) AS settled_net,
    sum(IF(tipo_lancamento = 'Liquidação Antecipada', net, 0))::DECIMAL(25,2) AS early_net,
    (sum(net) - settled_net - early_net)::DECIMAL(25,2) AS open_net,
    (sale_net - sum(net))::DECIMAL(25,2) AS net_gap,
    CASE WHEN instalments_seen <> instalments_expected THEN 'incomplete'
         WHEN abs(net_gap) >= 0.02 THEN 'mismatch'
         WHEN bool_and(tipo_lancamento IN ('Liquidação Normal', 'Liquidação Antecipada'))
             THEN 'settled'
         ELSE 'open' END AS verdict
FROM newest_reports
GROUP BY nsu
