-- uses: tricard_accepted
SELECT file_name, line_no,
    texts['tipo_registro'] AS tipo_registro,
    texts['numero_pv'] AS numero_pv,
    texts['numero_documento'] AS numero_documento,
    dates['data_lancamento'] AS data_lancamento,
    amounts['valor_lancamento'] AS valor_lancamento,
    texts['indicador_cd'] AS indicador_cd,
    texts['banco'] AS banco,
    texts['agencia'] AS agencia,
    texts['conta_corrente'] AS conta_corrente,
    texts['numero_rv'] AS numero_rv,
    dates['data_transacao_original'] AS data_transacao_original,
    texts['tipo_transacao'] AS tipo_transacao,
    amounts['valor_bruto_rv'] AS valor_bruto_rv,
    amounts['valor_taxa_desconto'] AS valor_taxa_desconto,
    texts['parcela_total'] AS parcela_total,
    texts['status_credito'] AS status_credito,
    texts['pv_original'] AS pv_original,
    texts['motivo_ajuste'] AS motivo_ajuste,
    texts['numero_cartao'] AS numero_cartao,
    amounts['valor_credito_original'] AS valor_credito_original,
    dates['data_vencimento_original'] AS data_vencimento_original
FROM tricard_accepted
WHERE kind = 'FINANCEIRO'
