-- uses: scenario_months
SELECT * FROM scenario_months ORDER BY mes, scenario_id
