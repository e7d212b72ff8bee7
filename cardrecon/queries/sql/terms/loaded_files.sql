-- The files that the ledger shows as loaded.
SELECT nome_arquivo AS file_name, id AS file_id
FROM controle_arquivos
WHERE status_processamento = 'SUCESSO'
