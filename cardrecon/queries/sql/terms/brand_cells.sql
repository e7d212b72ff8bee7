-- The year up to 2025-06-30 per month, brand and category, from each instalment's last load.
-- uses: reports
SELECT strftime(sale_date, '%Y-%m') AS mes, codigo_bandeira AS bandeira,
    CASE WHEN tipo_produto = 'D' THEN 'Debit'
         WHEN tipo_produto = 'C' AND n <= 1 THEN 'Sight'
         WHEN tipo_produto = 'C' AND n <= 6 THEN '2-6x'
         WHEN tipo_produto = 'C' AND n <= 12 THEN '7-12x'
         ELSE 'Other' END AS category,
    sum(IF(numero_total_parcelas = '0', valor_bruto_venda, valor_bruto_parcela))::DECIMAL(25,2)
        AS volume_bruto,
    sum(IF(numero_total_parcelas = '0', valor_desconto, valor_desconto_parcela))::DECIMAL(25,2)
        AS mdr_cobrado
FROM (
    SELECT *, IF(numero_total_parcelas SIMILAR TO '[0-9]+', numero_total_parcelas::DOUBLE, 0) AS n
    FROM reports
    QUALIFY created_at = max(created_at) FILTER (sale_date >= DATE '2024-06-30')
        OVER (PARTITION BY nsu, parcela))
GROUP BY ALL
