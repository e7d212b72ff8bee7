-- uses: audited_reports, stored_fields
SELECT file_name, nsu, parcela, occurrence, statement_line, stored_line,
    CASE WHEN stored_line IS NULL THEN 'missing'
         WHEN statement_line IS NULL THEN 'extra'
         WHEN len(differing) > 0 THEN 'changed'
         ELSE 'same' END AS verdict,
    IF(verdict = 'changed', array_to_string(differing, ','), '') AS changed_fields,
    net_change
FROM (
    SELECT file_name, nsu, parcela, occurrence,
        detail.line_no AS statement_line,
        fact.line_no AS stored_line,
        [name FOR name IN field_names IF CASE WHEN starts_with(name, 'valor_')
            THEN detail.fields[name]::DECIMAL(15,2) <> coalesce(fact.fields[name]::DECIMAL(15,2), 0)
            ELSE detail.fields[name] <> coalesce(fact.fields[name], '') END] AS differing,
        (coalesce(detail.net, 0) - coalesce(fact.net, 0))::DECIMAL(25,2) AS net_change
    FROM (FROM audited_reports WHERE NOT is_stored) AS detail
    FULL JOIN (FROM audited_reports WHERE is_stored) AS fact
        USING (file_name, nsu, parcela, occurrence), stored_fields)
