-- uses: accepted_reports, loaded_files
WITH earlier AS (
    SELECT DISTINCT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, codigo_produto
    FROM transacoes
), waiting AS (
    SELECT nsu_host_transacao, valor_bruto_venda, valor_liquido_venda, codigo_produto
    FROM accepted_reports ANTI JOIN loaded_files USING (file_name)
)
SELECT codigo_produto, count(*) AS total_transacoes,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS valor_total,
    sum(valor_bruto_venda - valor_liquido_venda)::DECIMAL(25,2) AS mdr_nominal,
    100 * mdr_nominal / nullif(valor_total, 0) AS mdr_percentual,
    coalesce(max(sales), 0) AS sales_before, coalesce(max(fee), 0)::DECIMAL(25,2) AS mdr_before
FROM (FROM earlier UNION FROM waiting)
LEFT JOIN (
    SELECT codigo_produto, count(*) AS sales, sum(valor_bruto_venda - valor_liquido_venda) AS fee
    FROM earlier
    GROUP BY ALL) USING (codigo_produto)
WHERE codigo_produto IN (
    SELECT codigo_produto FROM produto UNION SELECT codigo_produto FROM waiting)
GROUP BY codigo_produto
