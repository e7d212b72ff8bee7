-- uses: reports
SELECT nsu, parcela, identificacao_loja, codigo_produto, tipo_lancamento, data_lancamento,
    net AS valor_liquido, file_name, line_no,
    count(*) OVER (PARTITION BY nsu, parcela) AS report_count,
    count(*) OVER (PARTITION BY nsu, parcela, created_at) AS tied_count
FROM reports
QUALIFY version = max(version) OVER (PARTITION BY nsu, parcela)
