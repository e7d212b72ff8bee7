-- The details of accepted EXTRATO files, typed and labelled.
-- uses: extrato_cut, extrato_verdicts
SELECT file_name, line_no, header_date AS data_geracao,
    texts['identificacao_loja'] AS identificacao_loja,
    TRY_CAST(texts['nsu_host_transacao'] AS BIGINT)::VARCHAR AS nsu_host_transacao,
    try_strptime(texts['data_transacao'], '%Y%m%d') AS data_transacao,
    texts['horario_transacao'] AS horario_transacao,
    ['Previsão', 'Liquidação Normal', 'Liquidação Antecipada']
        [TRY_CAST(texts['tipo_lancamento'] AS INT) + 1] AS tipo_lancamento,
    try_strptime(texts['data_lancamento'], '%Y%m%d')::DATE AS data_lancamento,
    texts['tipo_produto'] AS tipo_produto,
    ['Manual', 'Pos', 'Pdv', 'Trn Off', 'Internet', 'URA', NULL, 'Indefinido', 'Outros']
        [TRY_CAST(texts['meio_captura'] AS INT)] AS meio_captura,
    amounts['valor_bruto_venda'] AS valor_bruto_venda,
    amounts['valor_desconto'] AS valor_desconto,
    amounts['valor_liquido_venda'] AS valor_liquido_venda,
    texts['numero_cartao'] AS numero_cartao,
    TRY_CAST(texts['numero_parcela'] AS BIGINT)::VARCHAR AS numero_parcela,
    TRY_CAST(texts['numero_total_parcelas'] AS BIGINT)::VARCHAR AS numero_total_parcelas,
    TRY_CAST(texts['nsu_host_parcela'] AS BIGINT)::VARCHAR AS nsu_host_parcela,
    amounts['valor_bruto_parcela'] AS valor_bruto_parcela,
    amounts['valor_desconto_parcela'] AS valor_desconto_parcela,
    amounts['valor_liquido_parcela'] AS valor_liquido_parcela,
    texts['banco'] AS banco,
    texts['agencia'] AS agencia,
    texts['conta'] AS conta,
    texts['codigo_autorizacao'] AS codigo_autorizacao,
    MAP {'001': 'Master', '002': 'Visa', '007': 'Elo'}[texts['codigo_bandeira']] AS codigo_bandeira,
    coalesce(['Visa Crédito', 'Master Crédito', 'Visa Débito', 'Master Débito', 'Elo Crédito',
        'Elo Débito'][TRY_CAST(texts['codigo_produto'] AS INT)], 'Outros') AS codigo_produto,
    amounts['valor_tx_interchange_tarifa'] AS valor_tx_interchange_tarifa,
    amounts['valor_tx_administracao'] AS valor_tx_administracao,
    amounts['valor_tx_interchange_parcela'] AS valor_tx_interchange_parcela,
    amounts['valor_tx_administracao_parcela'] AS valor_tx_administracao_parcela,
    amounts['valor_redutor_multi_fronteira'] AS valor_redutor_multi_fronteira,
    amounts['valor_tx_antecipacao'] AS valor_tx_antecipacao,
    amounts['valor_liquido_antecipado'] AS valor_liquido_antecipado,
    'Normal' AS tipo_transacao,
    texts['codigo_pedido'] AS codigo_pedido,
    texts['sigla_pais'] AS sigla_pais,
    texts['codigo_ec_venda'] AS codigo_ec_venda,
    texts['codigo_ec_pagamento'] AS codigo_ec_pagamento,
    texts['cnpj_ec_pagamento'] AS cnpj_ec_pagamento,
    try_strptime(texts['data_vencimento_original'], '%Y%m%d')::DATE AS data_vencimento_original,
    texts['indicador_deb_balance'] AS indicador_deb_balance,
    texts['indicador_reenvio'] AS indicador_reenvio,
    lpad(texts['nsu_origem'], 6, '0') AS nsu_origem,
    texts['numero_operacao_recebivel'] AS numero_operacao_recebivel,
    texts['sequencial_operacao_recebivel'] AS sequencial_operacao_recebivel,
    texts['tipo_operacao_recebivel'] AS tipo_operacao_recebivel,
    amounts['valor_operacao_recebivel'] AS valor_operacao_recebivel
FROM extrato_cut JOIN extrato_verdicts USING (file_name)
WHERE reason IS NULL
