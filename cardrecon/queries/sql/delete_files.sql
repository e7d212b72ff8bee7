-- uses: listed_files
SELECT coalesce(nome_arquivo, requested.file_name) AS file_name,
    CASE WHEN nome_arquivo IS NULL THEN 'unknown'
         WHEN contains(nome_arquivo, '_202503') THEN 'deleted'
         ELSE 'kept' END AS outcome,
    coalesce(facts, 0) AS facts_before,
    IF(outcome = 'kept', facts_before, 0) AS facts_after
FROM controle_arquivos
LEFT JOIN (SELECT file_id, count(*) AS facts FROM transacoes GROUP BY ALL) ON file_id = id
FULL JOIN (FROM listed_files WHERE contains(file_name, '_202503')) AS requested
    ON requested.file_name = nome_arquivo
