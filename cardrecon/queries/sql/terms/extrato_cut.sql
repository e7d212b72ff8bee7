-- One row per EXTRATO detail, with maps from field names to texts and to amounts.
-- uses: extrato_fields
SELECT file_name, line_no, bool_and(is_valid) AS is_valid,
    map_from_entries(list((field_name, text))) AS texts,
    map_from_entries(list((field_name, amount))) AS amounts
FROM extrato_fields
GROUP BY file_name, line_no
