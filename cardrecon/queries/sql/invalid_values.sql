-- uses: extrato_fields
SELECT file_name, line_no, field_name, text AS bad_value FROM extrato_fields WHERE NOT is_valid
