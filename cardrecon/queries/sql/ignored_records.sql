-- uses: file_lines
SELECT family, line_text[:IF(family = 'EXTRATO', 2, 3)] AS record_code, count(*) AS line_count,
    count(DISTINCT file_name) AS file_count, min(file_name) AS first_file
FROM file_lines
WHERE family IS NOT NULL AND part IS NULL
GROUP BY ALL
