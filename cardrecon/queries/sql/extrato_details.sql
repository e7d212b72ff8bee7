-- uses: extrato_cut
SELECT file_name, line_no,
    texts['codigo_registro'] AS codigo_registro,
    texts['identificacao_loja'] AS identificacao_loja,
    texts['nsu_host_transacao'] AS nsu_host_transacao,
    texts['data_transacao'] AS data_transacao,
    texts['horario_transacao'] AS horario_transacao,
    texts['tipo_lancamento'] AS tipo_lancamento,
    texts['data_lancamento'] AS data_lancamento,
    texts['tipo_produto'] AS tipo_produto,
    texts['meio_captura'] AS meio_captura,
    amounts['valor_bruto_venda'] AS valor_bruto_venda,
    amounts['valor_desconto'] AS valor_desconto,
    amounts['valor_liquido_venda'] AS valor_liquido_venda,
    texts['numero_cartao'] AS numero_cartao,
    texts['numero_parcela'] AS numero_parcela,
    texts['numero_total_parcelas'] AS numero_total_parcelas,
    texts['nsu_host_parcela'] AS nsu_host_parcela,
    amounts['valor_bruto_parcela'] AS valor_bruto_parcela,
    amounts['valor_desconto_parcela'] AS valor_desconto_parcela,
    amounts['valor_liquido_parcela'] AS valor_liquido_parcela,
    texts['banco'] AS banco,
    texts['agencia'] AS agencia,
    texts['conta'] AS conta,
    texts['codigo_autorizacao'] AS codigo_autorizacao,
    texts['codigo_bandeira'] AS codigo_bandeira,
    texts['codigo_produto'] AS codigo_produto,
    amounts['valor_tx_interchange_tarifa'] AS valor_tx_interchange_tarifa,
    amounts['valor_tx_administracao'] AS valor_tx_administracao,
    amounts['valor_tx_interchange_parcela'] AS valor_tx_interchange_parcela,
    amounts['valor_tx_administracao_parcela'] AS valor_tx_administracao_parcela,
    amounts['valor_redutor_multi_fronteira'] AS valor_redutor_multi_fronteira,
    amounts['valor_tx_antecipacao'] AS valor_tx_antecipacao,
    amounts['valor_liquido_antecipado'] AS valor_liquido_antecipado,
    texts['tipo_transacao'] AS tipo_transacao,
    texts['codigo_pedido'] AS codigo_pedido,
    texts['sigla_pais'] AS sigla_pais,
    texts['reservado'] AS reservado,
    texts['codigo_ec_venda'] AS codigo_ec_venda,
    texts['codigo_ec_pagamento'] AS codigo_ec_pagamento,
    texts['cnpj_ec_pagamento'] AS cnpj_ec_pagamento,
    texts['data_vencimento_original'] AS data_vencimento_original,
    texts['indicador_deb_balance'] AS indicador_deb_balance,
    texts['indicador_reenvio'] AS indicador_reenvio,
    texts['nsu_origem'] AS nsu_origem,
    texts['reservado_final'] AS reservado_final,
    texts['numero_operacao_recebivel'] AS numero_operacao_recebivel,
    texts['sequencial_operacao_recebivel'] AS sequencial_operacao_recebivel,
    texts['tipo_operacao_recebivel'] AS tipo_operacao_recebivel,
    amounts['valor_operacao_recebivel'] AS valor_operacao_recebivel,
    texts['nseq'] AS nseq
FROM extrato_cut
