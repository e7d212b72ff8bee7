-- uses: tricard_accepted
SELECT texts['numero_pv'] AS numero_pv, texts['numero_rv'] AS numero_rv,
    count(*) FILTER (kind = 'VENDA') AS sale_count,
    sum(IF(kind = 'VENDA', amounts['valor_liquido'], 0))::DECIMAL(25,2) AS sold_net,
    sum(IF(code = '034', amount, 0))::DECIMAL(25,2) AS credited,
    sum(IF(code = '036', amounts['valor_credito_original'], 0))::DECIMAL(25,2) AS advanced,
    (advanced - sum(IF(code = '036', amount, 0)))::DECIMAL(25,2) AS advance_cost,
    sum(IF(code = '035', IF(texts['indicador_cd'] = 'D', -amount, amount), 0))::DECIMAL(25,2)
        AS adjusted,
    (sold_net - credited - advanced)::DECIMAL(25,2) AS outstanding
FROM (
    SELECT *, texts['tipo_registro'] AS code, amounts['valor_lancamento'] AS amount
    FROM tricard_accepted)
WHERE texts['numero_rv'] <> ''
GROUP BY numero_pv, numero_rv
