-- uses: tricard_accepted
SELECT file_name, line_no,
    texts['tipo_registro'] AS tipo_registro,
    texts['numero_pv'] AS numero_pv,
    texts['numero_rv'] AS numero_rv,
    dates['data_venda'] AS data_venda,
    texts['numero_cv_nsu'] AS numero_cv_nsu,
    texts['numero_cartao'] AS numero_cartao,
    amounts['valor_bruto'] AS valor_bruto,
    amounts['valor_gorjeta'] AS valor_gorjeta,
    amounts['valor_desconto'] AS valor_desconto,
    amounts['valor_liquido'] AS valor_liquido,
    texts['nr_autorizacao'] AS nr_autorizacao,
    texts['hora_transacao'] AS hora_transacao,
    texts['tipo_captura'] AS tipo_captura,
    texts['nr_terminal'] AS nr_terminal,
    texts['sigla_pais'] AS sigla_pais,
    coalesce(TRY_CAST(texts['numero_parcelas'] AS INT), 1) AS numero_parcelas,
    texts['numero_referencia'] AS numero_referencia
FROM tricard_accepted
WHERE kind = 'VENDA'
