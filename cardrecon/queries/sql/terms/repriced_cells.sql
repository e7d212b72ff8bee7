-- The product cells at the proposed rates. A cell without a rate keeps its fee.
-- uses: product_cells, proposed_rates
SELECT product_cells.*,
    coalesce(volume_total * rate * 0.01, mdr_atual)::DECIMAL(38,8) AS mdr_proposto,
    (mdr_proposto - mdr_atual)::DECIMAL(38,8) AS diferenca_mdr
FROM product_cells LEFT JOIN proposed_rates USING (codigo_produto, tipo_parcelamento)
