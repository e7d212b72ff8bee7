-- Every line, with the part that it plays in its file.
-- uses: opened_files
SELECT *,
    CASE WHEN family = 'EXTRATO' AND line_no = 0 AND line_text[:2] = 'A0' THEN 'header'
         WHEN family = 'EXTRATO' AND is_last AND line_text[:2] = 'A9' THEN 'trailer'
         WHEN family = 'EXTRATO' AND line_no > 0 AND NOT is_last AND line_text[:2] = 'CV'
             THEN 'detail'
         WHEN line_no = 0 AND kind || line_text[:3] IN ('VENDA002', 'FINANCEIRO030', 'SALDO060')
             THEN 'header'
         WHEN kind || line_text[:3] IN ('VENDA008', 'VENDA012', 'FINANCEIRO034', 'FINANCEIRO035',
                                        'FINANCEIRO036', 'SALDO062') THEN 'detail'
    END AS part
FROM (
    SELECT * EXCLUDE (line_count), line_no = line_count - 1 AS is_last
    FROM (
        SELECT file_name, family, kind, len(lines) AS line_count, unnest(lines) AS line_text,
            (generate_subscripts(lines, 1) - 1)::INT AS line_no
        FROM opened_files))
