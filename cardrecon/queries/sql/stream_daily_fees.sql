-- uses: reports
SELECT sale_date, codigo_produto, count(*) AS total_transacoes,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS valor_total,
    sum(sale_fee)::DECIMAL(25,2) AS mdr_nominal
FROM (
    SELECT DISTINCT nsu, data_transacao, codigo_produto, valor_bruto_venda, sale_fee, sale_date
    FROM reports)
GROUP BY ALL
