-- uses: tricard_accepted
SELECT file_name, line_no,
    texts['numero_oc'] AS numero_oc,
    texts['tipo_transacao'] AS tipo_transacao,
    texts['banco'] AS banco,
    texts['agencia'] AS agencia,
    texts['conta_corrente'] AS conta_corrente,
    dates['data_vencimento'] AS data_vencimento,
    texts['numero_ec'] AS numero_ec,
    amounts['valor_bruto'] AS valor_bruto,
    amounts['valor_desconto'] AS valor_desconto,
    amounts['valor_gorjeta'] AS valor_gorjeta,
    amounts['valor_liquido'] AS valor_liquido,
    texts['numero_pv'] AS numero_pv,
    TRY_CAST(texts['numero_parcela'] AS INT) AS numero_parcela
FROM tricard_accepted
WHERE kind = 'SALDO'
