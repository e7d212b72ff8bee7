-- The fields of an EXTRATO detail: 0-based start, exclusive end and form.
SELECT * FROM (VALUES
    ('codigo_registro', 0, 2, 'text'),
    ('identificacao_loja', 2, 17, 'pad'),
    ('nsu_host_transacao', 17, 29, 'text'),
    ('data_transacao', 29, 37, 'text'),
    ('horario_transacao', 37, 43, 'text'),
    ('tipo_lancamento', 43, 44, 'text'),
    ('data_lancamento', 44, 52, 'text'),
    ('tipo_produto', 52, 53, 'text'),
    ('meio_captura', 53, 54, 'text'),
    ('valor_bruto_venda', 54, 65, 'amount'),
    ('valor_desconto', 65, 76, 'amount'),
    ('valor_liquido_venda', 76, 87, 'amount'),
    ('numero_cartao', 87, 106, 'pad'),
    ('numero_parcela', 106, 108, 'pad'),
    ('numero_total_parcelas', 108, 110, 'pad'),
    ('nsu_host_parcela', 110, 122, 'pad'),
    ('valor_bruto_parcela', 122, 133, 'amount'),
    ('valor_desconto_parcela', 133, 144, 'amount'),
    ('valor_liquido_parcela', 144, 155, 'amount'),
    ('banco', 155, 158, 'text'),
    ('agencia', 158, 164, 'text'),
    ('conta', 164, 175, 'text'),
    ('codigo_autorizacao', 175, 187, 'pad'),
    ('codigo_bandeira', 187, 190, 'pad'),
    ('codigo_produto', 190, 193, 'pad'),
    ('valor_tx_interchange_tarifa', 193, 204, 'amount'),
    ('valor_tx_administracao', 204, 215, 'amount'),
    ('valor_tx_interchange_parcela', 215, 226, 'amount'),
    ('valor_tx_administracao_parcela', 226, 237, 'amount'),
    ('valor_redutor_multi_fronteira', 237, 248, 'amount'),
    ('valor_tx_antecipacao', 248, 259, 'amount'),
    ('valor_liquido_antecipado', 259, 270, 'amount'),
    ('tipo_transacao', 270, 272, 'text'),
    ('codigo_pedido', 272, 302, 'text'),
    ('sigla_pais', 302, 305, 'text'),
    ('reservado', 305, 356, 'text'),
    ('codigo_ec_venda', 305, 314, 'text'),
    ('codigo_ec_pagamento', 314, 323, 'text'),
    ('cnpj_ec_pagamento', 323, 337, 'text'),
    ('data_vencimento_original', 337, 345, 'text'),
    ('indicador_deb_balance', 345, 346, 'text'),
    ('indicador_reenvio', 346, 347, 'text'),
    ('nsu_origem', 347, 353, 'text'),
    ('reservado_final', 353, 356, 'text'),
    ('numero_operacao_recebivel', 356, 376, 'text'),
    ('sequencial_operacao_recebivel', 376, 378, 'text'),
    ('tipo_operacao_recebivel', 378, 379, 'text'),
    ('valor_operacao_recebivel', 379, 390, 'amount'),
    ('nseq', 390, 397, 'text')
) AS layout(field_name, field_start, field_end, form)
