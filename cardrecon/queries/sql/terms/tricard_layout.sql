-- The fields of each TRICARD record: 0-based start, exclusive end, form, and whether the line
-- must go on after the field for it to be read.
SELECT * FROM (VALUES
    ('002', 'tipo_registro', 0, 3, 'raw', false),
    ('002', 'data_emissao', 3, 11, 'raw', false),
    ('002', 'literal', 11, 19, 'text', false),
    ('002', 'nome_comercial', 49, 71, 'text', false),
    ('002', 'seq_movimento', 71, 77, 'raw', false),
    ('002', 'pv_grupo', 77, 86, 'raw', false),
    ('002', 'tipo_processamento', 86, 101, 'text', false),
    ('002', 'versao', 101, 121, 'text', false),
    ('030', 'tipo_registro', 0, 3, 'raw', false),
    ('030', 'data_emissao', 3, 11, 'raw', false),
    ('030', 'literal', 11, 19, 'text', false),
    ('030', 'nome_comercial', 53, 75, 'text', false),
    ('030', 'seq_movimento', 75, 81, 'raw', false),
    ('030', 'pv_grupo', 81, 90, 'raw', false),
    ('030', 'tipo_processamento', 90, 105, 'text', false),
    ('030', 'versao', 105, 125, 'text', false),
    ('060', 'tipo_registro', 0, 3, 'raw', false),
    ('060', 'data_emissao', 3, 11, 'raw', false),
    ('060', 'literal', 11, 19, 'text', false),
    ('060', 'nome_comercial', 59, 81, 'text', false),
    ('060', 'seq_movimento', 81, 87, 'raw', false),
    ('060', 'pv_grupo', 87, 96, 'raw', false),
    ('060', 'tipo_processamento', 96, 111, 'text', false),
    ('008', 'tipo_registro', 0, 3, 'raw', false),
    ('008', 'numero_pv', 3, 12, 'text', false),
    ('008', 'numero_rv', 12, 21, 'text', false),
    ('008', 'data_venda', 21, 29, 'date', false),
    ('008', 'numero_cv_nsu', 86, 98, 'text', false),
    ('008', 'numero_cartao', 67, 83, 'text', false),
    ('008', 'valor_bruto', 37, 52, 'amount', false),
    ('008', 'valor_gorjeta', 52, 67, 'amount', false),
    ('008', 'valor_desconto', 111, 126, 'amount', false),
    ('008', 'valor_liquido', 203, 218, 'amount', false),
    ('008', 'nr_autorizacao', 126, 132, 'text', false),
    ('008', 'hora_transacao', 132, 138, 'text', false),
    ('008', 'tipo_captura', 202, 203, 'text', false),
    ('008', 'nr_terminal', 218, 226, 'text', false),
    ('008', 'sigla_pais', 226, 229, 'text', false),
    ('008', 'numero_referencia', 98, 111, 'text', false),
    ('012', 'tipo_registro', 0, 3, 'raw', false),
    ('012', 'numero_pv', 3, 12, 'text', false),
    ('012', 'numero_rv', 12, 21, 'text', false),
    ('012', 'data_venda', 21, 29, 'date', false),
    ('012', 'numero_cv_nsu', 88, 100, 'text', false),
    ('012', 'numero_cartao', 67, 83, 'text', false),
    ('012', 'valor_bruto', 37, 52, 'amount', false),
    ('012', 'valor_gorjeta', 52, 67, 'amount', false),
    ('012', 'valor_desconto', 113, 128, 'amount', false),
    ('012', 'valor_liquido', 205, 220, 'amount', false),
    ('012', 'nr_autorizacao', 128, 134, 'text', false),
    ('012', 'hora_transacao', 134, 140, 'text', false),
    ('012', 'tipo_captura', 204, 205, 'text', false),
    ('012', 'nr_terminal', 250, 258, 'text', false),
    ('012', 'sigla_pais', 258, 261, 'text', false),
    ('012', 'numero_parcelas', 86, 88, 'int', false),
    ('012', 'numero_referencia', 100, 113, 'text', false),
    ('034', 'tipo_registro', 0, 3, 'raw', false),
    ('034', 'numero_pv', 3, 12, 'text', false),
    ('034', 'numero_documento', 12, 23, 'text', false),
    ('034', 'data_lancamento', 23, 31, 'date', false),
    ('034', 'valor_lancamento', 31, 46, 'amount', false),
    ('034', 'indicador_cd', 46, 47, 'text', false),
    ('034', 'banco', 47, 50, 'text', false),
    ('034', 'agencia', 50, 56, 'text', false),
    ('034', 'conta_corrente', 56, 67, 'text', false),
    ('034', 'numero_rv', 75, 84, 'text', false),
    ('034', 'data_transacao_original', 84, 92, 'date', false),
    ('034', 'tipo_transacao', 93, 94, 'text', false),
    ('034', 'valor_bruto_rv', 94, 109, 'amount', false),
    ('034', 'valor_taxa_desconto', 109, 124, 'amount', false),
    ('034', 'parcela_total', 124, 129, 'text', false),
    ('034', 'status_credito', 129, 131, 'text', false),
    ('034', 'pv_original', 131, 140, 'text', false),
    ('035', 'tipo_registro', 0, 3, 'raw', false),
    ('035', 'numero_pv', 3, 12, 'text', false),
    ('035', 'numero_documento', 12, 21, 'text', false),
    ('035', 'data_lancamento', 21, 29, 'date', false),
    ('035', 'valor_lancamento', 29, 44, 'amount', false),
    ('035', 'indicador_cd', 44, 45, 'text', false),
    ('035', 'numero_rv', 99, 108, 'text', true),
    ('035', 'data_transacao_original', 91, 99, 'date', true),
    ('035', 'pv_original', 137, 146, 'text', true),
    ('035', 'motivo_ajuste', 47, 75, 'text', true),
    ('035', 'numero_cartao', 75, 91, 'text', true),
    ('036', 'tipo_registro', 0, 3, 'raw', false),
    ('036', 'numero_pv', 3, 12, 'text', false),
    ('036', 'numero_documento', 12, 23, 'text', false),
    ('036', 'data_lancamento', 23, 31, 'date', false),
    ('036', 'valor_lancamento', 31, 46, 'amount', false),
    ('036', 'indicador_cd', 46, 47, 'text', false),
    ('036', 'banco', 47, 50, 'text', false),
    ('036', 'agencia', 50, 56, 'text', false),
    ('036', 'conta_corrente', 56, 67, 'text', false),
    ('036', 'numero_rv', 67, 76, 'text', false),
    ('036', 'data_transacao_original', 76, 84, 'date', false),
    ('036', 'valor_bruto_rv', 112, 127, 'amount', false),
    ('036', 'valor_taxa_desconto', 127, 142, 'amount', false),
    ('036', 'parcela_total', 107, 112, 'text', false),
    ('036', 'pv_original', 142, 151, 'text', false),
    ('036', 'valor_credito_original', 84, 99, 'amount', false),
    ('036', 'data_vencimento_original', 99, 107, 'date', false),
    ('062', 'numero_oc', 3, 18, 'text', false),
    ('062', 'tipo_transacao', 18, 19, 'text', false),
    ('062', 'banco', 19, 22, 'text', false),
    ('062', 'agencia', 22, 31, 'text', false),
    ('062', 'conta_corrente', 31, 42, 'text', false),
    ('062', 'data_vencimento', 42, 50, 'date', false),
    ('062', 'numero_ec', 50, 59, 'text', false),
    ('062', 'valor_bruto', 90, 105, 'amount', false),
    ('062', 'valor_desconto', 105, 120, 'amount', false),
    ('062', 'valor_gorjeta', 120, 135, 'amount', false),
    ('062', 'valor_liquido', 135, 150, 'amount', false),
    ('062', 'numero_pv', 150, 159, 'text', false),
    ('062', 'numero_parcela', 159, 161, 'int', false)
) AS layout(code, field_name, field_start, field_end, form, is_optional)
