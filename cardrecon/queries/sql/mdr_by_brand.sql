-- uses: brand_cells
SELECT * FROM brand_cells ORDER BY mes, bandeira, category
