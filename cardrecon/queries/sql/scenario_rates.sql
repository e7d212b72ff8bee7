-- uses: scenario_cells
SELECT DISTINCT scenario_id, bandeira, category, rate_percent FROM scenario_cells
