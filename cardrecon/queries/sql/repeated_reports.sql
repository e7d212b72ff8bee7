-- uses: reports
SELECT nsu, parcela, tipo_lancamento, data_lancamento, count(*) AS report_count,
    count(DISTINCT file_id) AS file_count, count(DISTINCT identificacao_loja) AS store_count,
    count(*) FILTER (indicador_reenvio = 'R') AS resent_count,
    (max(net) - min(net))::DECIMAL(25,2) AS net_spread
FROM reports
GROUP BY ALL
HAVING count(*) > 1
