-- uses: product_cells
SELECT * FROM product_cells
