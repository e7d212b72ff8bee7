-- uses: scenario_months
SELECT scenario_id, coalesce(sum(mdr_atual), 0)::DECIMAL(25,2) AS total_atual,
    coalesce(sum(mdr_proposto), 0)::DECIMAL(25,2) AS total_proposto,
    (total_proposto - total_atual)::DECIMAL(25,2) AS diferenca,
    100 * diferenca / nullif(total_atual, 0) AS diferenca_percentual
FROM brand_scenarios LEFT JOIN scenario_months USING (scenario_id)
GROUP BY scenario_id
