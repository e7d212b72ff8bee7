-- uses: product_cells
WITH months AS (
    SELECT codigo_produto, mes, sum(volume_total)::DECIMAL(25,2) AS volume_total,
        sum(mdr_atual)::DECIMAL(25,2) AS mdr_atual
    FROM product_cells
    GROUP BY ALL
)
SELECT *, 100 * mdr_atual / nullif(volume_total, 0) AS mdr_percentual,
    (SELECT 100 * mdr_atual / nullif(volume_total, 0) FROM months
     WHERE codigo_produto = this.codigo_produto AND mes = this.mes - INTERVAL 1 MONTH)
        AS previous_percentual,
    (SELECT 100 * sum(mdr_atual) / nullif(sum(volume_total), 0) FROM months
     WHERE codigo_produto = this.codigo_produto
         AND mes BETWEEN this.mes - INTERVAL 2 MONTH AND this.mes) AS three_month_percentual,
    mdr_atual / nullif(sum(mdr_atual) OVER (PARTITION BY mes), 0) AS fee_share
FROM months AS this
