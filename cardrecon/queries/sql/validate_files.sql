-- uses: extrato_verdicts, extrato_fields
SELECT file_name, reason IS NULL AS accepted, reason, detail_count, bad_detail_count,
    coalesce(string_agg(field_name, chr(10) ORDER BY field_start), '') AS failed_fields
FROM extrato_verdicts
LEFT JOIN (
    SELECT DISTINCT file_name, field_name, field_start FROM extrato_fields WHERE NOT is_valid
) USING (file_name)
GROUP BY ALL
