-- Charged and proposed fees per scenario and month.
-- uses: scenario_cells
SELECT scenario_id, mes, sum(mdr_cobrado)::DECIMAL(25,2) AS mdr_atual,
    round(sum(mdr_proposto) + max(monthly_fee), 2)::DECIMAL(25,2) AS mdr_proposto
FROM scenario_cells
GROUP BY ALL
