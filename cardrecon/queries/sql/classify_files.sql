-- uses: listed_files
SELECT file_name, status_processamento AS ledger_status, erro_processamento AS ledger_error,
    CASE WHEN ledger_status IS NULL AND NOT is_archived THEN 1
         WHEN ledger_status IS NULL THEN 2
         WHEN ledger_status = 'ERRO' THEN 3
         WHEN ledger_status = 'SUCESSO' AND NOT is_archived THEN 4
         WHEN is_remote AND ledger_status <> 'SUCESSO' THEN 5
         ELSE 0 END AS rule_no,
    CASE rule_no WHEN 0 THEN 'skip' WHEN 4 THEN 'DESINCRONIZADO' ELSE 'process' END AS decision
FROM listed_files LEFT JOIN controle_arquivos ON nome_arquivo = file_name
WHERE family IS NOT NULL
