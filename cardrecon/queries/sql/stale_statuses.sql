-- uses: reports, newest_reports
SELECT nsu, parcela,
    loaded.tipo_lancamento AS loaded_status, loaded.data_lancamento AS loaded_date,
    loaded.file_name AS loaded_file,
    issued.tipo_lancamento AS issued_status, issued.data_lancamento AS issued_date,
    issued.file_name AS issued_file
FROM newest_reports AS loaded
JOIN (
    FROM reports
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nsu, parcela ORDER BY data_geracao DESC, file_name DESC, line_no DESC, id DESC)
) AS issued USING (nsu, parcela)
WHERE loaded_status <> issued_status OR loaded_date <> issued_date
