-- uses: brand_cells
SELECT mes,
    list(struct_pack(bandeira, category, volume_bruto, mdr_cobrado) ORDER BY bandeira, category)
        AS entries
FROM brand_cells
GROUP BY mes
