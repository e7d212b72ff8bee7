-- uses: newest_sales
WITH points AS (
    SELECT codigo_produto, payment_count - 1 AS x, 100 * sale_fee / valor_bruto_venda AS y
    FROM newest_sales
    WHERE valor_bruto_venda > 0
), fits AS (
    SELECT codigo_produto, IF(min(x) = max(x), 0, regr_slope(y, x)) AS rate_per_instalment,
        avg(y) - rate_per_instalment * avg(x) AS base_rate
    FROM points
    GROUP BY codigo_produto
)
SELECT codigo_produto, count(*) AS sale_count, base_rate, rate_per_instalment,
    sqrt(avg(pow(y - base_rate - rate_per_instalment * x, 2))) AS rmse
FROM points JOIN fits USING (codigo_produto)
GROUP BY ALL
