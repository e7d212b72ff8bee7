-- The listed statements that a run attempts.
-- uses: listed_files
SELECT listed_files.*
FROM listed_files LEFT JOIN controle_arquivos ON nome_arquivo = file_name
WHERE family IS NOT NULL
    AND (status_processamento IS NULL
         OR status_processamento = 'ERRO'
         OR (is_remote AND status_processamento <> 'SUCESSO'))
