-- uses: file_outcomes
SELECT file_name,
    CASE kind WHEN 'VENDA' THEN 'tricard_vendas'
              WHEN 'FINANCEIRO' THEN 'tricard_financeiro'
              WHEN 'SALDO' THEN 'tricard_saldos' END AS target_table,
    status, reason, data_geracao, rows_loaded, amount_loaded
FROM file_outcomes
WHERE family = 'TRICARD'
