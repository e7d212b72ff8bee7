-- uses: listed_files
SELECT feed, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY feed ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_count
FROM (
    SELECT DISTINCT file_name[14:18] AS feed, file_name[-5:]::INT AS number
    FROM (SELECT file_name FROM listed_files UNION SELECT nome_arquivo FROM controle_arquivos)
    WHERE file_name SIMILAR TO 'EXTRATO_LOTE_[0-9]{5}_[0-9]{8}_[0-9]{5}')
QUALIFY missing_count > 0
