-- uses: repriced_cells
SELECT * FROM repriced_cells ORDER BY mes, codigo_produto, tipo_parcelamento
