-- Stated and stored reports of the acceptable files that were loaded, numbered on each side.
-- uses: accepted_reports, loaded_files
SELECT is_stored, file_name, nsu_host_transacao AS nsu, numero_parcela AS parcela, line_no,
    row_number() OVER (
        PARTITION BY is_stored, file_name, nsu_host_transacao, numero_parcela
        ORDER BY line_no, id)::INT AS occurrence,
    IF(numero_total_parcelas IN ('0', '1', ''), valor_liquido_venda, valor_liquido_parcela) AS net,
    to_json(both_sides)::MAP(VARCHAR, VARCHAR) AS fields
FROM (
    SELECT *, false AS is_stored FROM accepted_reports
    UNION ALL BY NAME
    SELECT *, true AS is_stored FROM transacoes) AS both_sides
WHERE file_name IN (SELECT file_name FROM accepted_reports)
    AND file_name IN (SELECT file_name FROM loaded_files UNION SELECT file_name FROM transacoes)
