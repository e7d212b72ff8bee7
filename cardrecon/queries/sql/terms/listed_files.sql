-- One row per name in the drop folder or the archive.
SELECT file_name,
    bool_or(folder = 'remote') AS is_remote,
    bool_or(folder = 'archive') AS is_archived,
    count(*) AS copy_count,
    max(size_bytes) AS max_size_bytes,
    max(modified_at) AS last_modified_at,
    CASE WHEN contains(file_name, 'TRICARD') THEN 'TRICARD'
         WHEN contains(file_name, 'EXTRATO') THEN 'EXTRATO' END AS family,
    CASE WHEN NOT contains(file_name, 'TRICARD') THEN NULL
         WHEN contains(file_name, '_VENDA.') THEN 'VENDA'
         WHEN contains(file_name, '_FINANCEIRO.') THEN 'FINANCEIRO'
         WHEN contains(file_name, '_SALDO.') THEN 'SALDO' END AS kind
FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM file_listing)
WHERE folder IN ('remote', 'archive') AND file_name <> ''
GROUP BY file_name
