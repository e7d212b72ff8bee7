SELECT nome_arquivo AS file_name, id AS file_id, status_processamento AS ledger_status,
    erro_processamento AS ledger_error
FROM controle_arquivos
