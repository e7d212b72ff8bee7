-- The fields of a detail that are stored, in layout order.
SELECT [
    'identificacao_loja', 'nsu_host_transacao', 'data_transacao', 'horario_transacao',
    'tipo_lancamento', 'data_lancamento', 'tipo_produto', 'meio_captura', 'valor_bruto_venda',
    'valor_desconto', 'valor_liquido_venda', 'numero_cartao', 'numero_parcela',
    'numero_total_parcelas', 'nsu_host_parcela', 'valor_bruto_parcela', 'valor_desconto_parcela',
    'valor_liquido_parcela', 'banco', 'agencia', 'conta', 'codigo_autorizacao', 'codigo_bandeira',
    'codigo_produto', 'valor_tx_interchange_tarifa', 'valor_tx_administracao',
    'valor_tx_interchange_parcela', 'valor_tx_administracao_parcela',
    'valor_redutor_multi_fronteira', 'valor_tx_antecipacao', 'valor_liquido_antecipado',
    'tipo_transacao', 'codigo_pedido', 'sigla_pais', 'data_vencimento_original',
    'indicador_deb_balance', 'indicador_reenvio', 'nsu_origem', 'numero_operacao_recebivel',
    'sequencial_operacao_recebivel', 'tipo_operacao_recebivel', 'valor_operacao_recebivel'] AS field_names
