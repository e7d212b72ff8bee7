-- uses: repriced_cells
SELECT mes, sum(volume_total)::DECIMAL(25,2) AS volume_total,
    sum(mdr_atual)::DECIMAL(25,2) AS mdr_atual, sum(mdr_proposto) AS mdr_proposto,
    sum(diferenca_mdr) AS diferenca_mdr,
    (SELECT sum(diferenca_mdr) FROM repriced_cells) AS impacto_total
FROM repriced_cells
GROUP BY mes
