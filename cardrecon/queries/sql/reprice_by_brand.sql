-- uses: scenario_cells
SELECT * EXCLUDE (monthly_fee) FROM scenario_cells
