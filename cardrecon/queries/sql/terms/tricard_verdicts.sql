-- Each TRICARD file with the first reason to reject it, null if there is none.
-- uses: opened_files, tricard_cut
SELECT file_name,
    max(dates['data_emissao']) AS header_date,
    CASE WHEN opened_files.kind IS NULL THEN 'no_kind'
         WHEN count(*) FILTER (part = 'header') = 0 THEN 'no_header'
         WHEN NOT bool_and(is_valid) THEN 'fields' END AS reason,
    count(*) FILTER (part = 'detail') AS detail_count
FROM opened_files LEFT JOIN tricard_cut USING (file_name)
WHERE family = 'TRICARD'
GROUP BY file_name, opened_files.kind
