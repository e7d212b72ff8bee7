-- uses: open_instalments
SELECT identificacao_loja,
    CASE WHEN overdue <= 0 THEN 'not_due'
         WHEN overdue <= 30 THEN '1-30'
         WHEN overdue <= 60 THEN '31-60'
         WHEN overdue <= 90 THEN '61-90'
         ELSE 'over_90' END AS age_band,
    count(*) AS instalment_count, sum(net)::DECIMAL(25,2) AS open_net,
    min(data_lancamento) AS oldest_due
FROM (SELECT *, DATE '2025-06-30' - data_lancamento AS overdue FROM open_instalments)
GROUP BY ALL
