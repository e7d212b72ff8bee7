-- The brand cells at each scenario's rates.
-- uses: brand_cells
SELECT * EXCLUDE (edit),
    CASE WHEN edit IS NULL THEN
             MAP {'Debit': 1.2, 'Sight': 1.8, '2-6x': 2.5, '7-12x': 3.5, 'Other': 0}[category]
         WHEN edit.rate_text SIMILAR TO '-?([0-9]+\.?[0-9]*|\.[0-9]+)'
             THEN edit.rate_text::DECIMAL(12,4)
         ELSE 0 END::DECIMAL(12,4) AS rate_percent,
    (volume_bruto * rate_percent * 0.01)::DECIMAL(38,8) AS mdr_proposto
FROM (
    SELECT scenario_id, coalesce(monthly_fee, 0) AS monthly_fee, cell.*,
        list_filter(edits, lambda e: e.bandeira = cell.bandeira AND e.category = cell.category)[-1]
            AS edit
    FROM brand_scenarios, brand_cells AS cell)
