SELECT file_name,
    first(file_name) OVER (PARTITION BY raw_bytes ORDER BY arrived_at, file_name) AS original_name,
    octet_length(raw_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY raw_bytes) AS copy_count
FROM statement_files
WHERE octet_length(raw_bytes) > 0
    AND (contains(file_name, 'EXTRATO') OR contains(file_name, 'TRICARD'))
QUALIFY file_name <> original_name
