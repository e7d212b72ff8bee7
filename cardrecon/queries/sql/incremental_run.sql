-- uses: planned_files, file_outcomes
SELECT file_name, planned_files.family, IF(is_archived, 'archive', 'remote') AS fetched_from,
    CASE status WHEN 'SUCESSO' THEN 'loaded' WHEN 'ERRO' THEN 'rejected' ELSE 'unavailable' END
        AS outcome,
    coalesce(rows_loaded, 0) AS rows_loaded
FROM planned_files LEFT JOIN file_outcomes USING (file_name)
