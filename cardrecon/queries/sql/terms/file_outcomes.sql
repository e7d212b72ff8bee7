-- What loading each statement of either family comes to.
-- uses: opened_files, extrato_verdicts, tricard_verdicts, accepted_reports, tricard_accepted
SELECT file_name, arrived_at, family, kind, reason, detail_count,
    IF(reason IS NULL, 'SUCESSO', 'ERRO') AS status,
    coalesce(header_date, DATE '2025-11-01') AS data_geracao,
    count(amount) AS rows_loaded,
    coalesce(sum(amount), 0)::DECIMAL(25,2) AS amount_loaded
FROM opened_files
JOIN (FROM extrato_verdicts UNION ALL BY NAME FROM tricard_verdicts) USING (file_name)
LEFT JOIN (
    SELECT file_name, valor_liquido_venda AS amount FROM accepted_reports
    UNION ALL
    SELECT file_name, coalesce(amounts['valor_liquido'], amounts['valor_lancamento'])
    FROM tricard_accepted) USING (file_name)
GROUP BY ALL
