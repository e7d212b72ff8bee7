-- uses: loaded_files, extrato_verdicts, accepted_reports
SELECT file_name, IF(reason IS NULL, 'SUCESSO', 'ERRO') AS status,
    coalesce(earlier.n, 0) AS rows_before, coalesce(earlier.fee, 0)::DECIMAL(25,2) AS fee_before,
    coalesce(later.n, 0) AS rows_after, coalesce(later.fee, 0)::DECIMAL(25,2) AS fee_after
FROM loaded_files JOIN extrato_verdicts USING (file_name)
LEFT JOIN (
    SELECT file_id, count(*) AS n, sum(valor_desconto) AS fee FROM transacoes GROUP BY ALL
) AS earlier USING (file_id)
LEFT JOIN (
    SELECT file_name, count(*) AS n, sum(valor_desconto) AS fee FROM accepted_reports GROUP BY ALL
) AS later USING (file_name)
