"""Schemas for the warehouse tables and externally supplied inputs."""

LEDGER = "controle_arquivos"
REPORTS = "transacoes"
DEPOSITS = "deposito_diario"
MASTER = "conciliacao_master"
ARCHIVE = "statement_archive"
# Tombstones for files removed from the archive. Their copies in an external archive are ignored.
WITHDRAWN = "withdrawn_copies"
# Daily totals of the master table. Unlike DEPOSITS, it excludes days that have since become empty.
SETTLED_DAYS = "settled_days"

# Dirty flag, set together with any change to the fact tables and cleared by a refresh, so an
# interruption between the two does not lose the pending refresh.
REFRESH_DUE = "refresh_due"

# Each fact table is sorted by this date column so that filters on it skip row groups and pages.
FACT_DATE_COLUMNS = {
    REPORTS: "data_transacao",
    "tricard_vendas": "data_venda",
    "tricard_financeiro": "data_lancamento",
    "tricard_saldos": "data_vencimento",
}
FACT_TABLES = tuple(FACT_DATE_COLUMNS)
DIMENSION_KEYS = {
    "tempo": "data",
    "loja": "identificacao_loja",
    "produto": "codigo_produto",
    "pagamento": "codigo_bandeira",
}
STAR_TABLES = (LEDGER, *DIMENSION_KEYS, *FACT_TABLES)

_AUDIT_DDL = "created_at timestamp_ntz, updated_at timestamp_ntz"
_LINEAGE_DDL = (
    f"file_id string, {_AUDIT_DDL}, file_name string, data_geracao date, line_no int"
)

WAREHOUSE_SCHEMAS = {
    LEDGER: f"""
        id string, nome_arquivo string, data_geracao date, data_processamento timestamp_ntz,
        status_processamento string, erro_processamento string,
        arquivo_google_drive_path string, {_AUDIT_DDL}""",
    "tempo": f"id string, data date, dia_semana string, mes int, ano int, {_AUDIT_DDL}",
    "loja": f"""
        id string, identificacao_loja string, codigo_ec_venda string, codigo_ec_pagamento string,
        cnpj_ec_pagamento string, {_AUDIT_DDL}, source_file string""",
    "produto": f"id string, codigo_produto string, descricao string, {_AUDIT_DDL}",
    "pagamento": f"id string, codigo_bandeira string, tipo_pagamento string, {_AUDIT_DDL}",
    REPORTS: f"""
        id string, data_transacao timestamp_ntz, horario_transacao string,
        tipo_lancamento string, data_lancamento date, valor_bruto_venda decimal(15,2),
        valor_liquido_venda decimal(15,2), valor_desconto decimal(15,2), tipo_produto string,
        meio_captura string, tipo_transacao string, codigo_bandeira string,
        codigo_produto string, identificacao_loja string, nsu_host_transacao string,
        numero_cartao string, numero_parcela string, numero_total_parcelas string,
        nsu_host_parcela string, valor_bruto_parcela decimal(15,2),
        valor_desconto_parcela decimal(15,2), valor_liquido_parcela decimal(15,2), banco string,
        agencia string, conta string, codigo_autorizacao string,
        valor_tx_interchange_tarifa decimal(15,2), valor_tx_administracao decimal(15,2),
        valor_tx_interchange_parcela decimal(15,2), valor_tx_administracao_parcela decimal(15,2),
        valor_redutor_multi_fronteira decimal(15,2), valor_tx_antecipacao decimal(15,2),
        valor_liquido_antecipado decimal(15,2), codigo_pedido string, sigla_pais string,
        data_vencimento_original date, indicador_deb_balance string, indicador_reenvio string,
        nsu_origem string, numero_operacao_recebivel string,
        sequencial_operacao_recebivel string, tipo_operacao_recebivel string,
        valor_operacao_recebivel decimal(15,2), {_LINEAGE_DDL}""",
    "tricard_vendas": f"""
        id string, tipo_registro string, numero_pv string, numero_rv string, data_venda date,
        numero_cv_nsu string, numero_cartao string, valor_bruto decimal(15,2),
        valor_gorjeta decimal(15,2), valor_desconto decimal(15,2), valor_liquido decimal(15,2),
        nr_autorizacao string, hora_transacao string, tipo_captura string, nr_terminal string,
        sigla_pais string, numero_parcelas int, numero_referencia string, {_LINEAGE_DDL}""",
    "tricard_financeiro": f"""
        id string, tipo_registro string, numero_pv string, numero_documento string,
        data_lancamento date, valor_lancamento decimal(15,2), indicador_cd string, banco string,
        agencia string, conta_corrente string, numero_rv string, data_transacao_original date,
        tipo_transacao string, valor_bruto_rv decimal(15,2), valor_taxa_desconto decimal(15,2),
        parcela_total string, status_credito string, pv_original string, motivo_ajuste string,
        numero_cartao string, valor_credito_original decimal(15,2),
        data_vencimento_original date, {_LINEAGE_DDL}""",
    "tricard_saldos": f"""
        id string, numero_oc string, tipo_transacao string, banco string, agencia string,
        conta_corrente string, data_vencimento date, numero_ec string, valor_bruto decimal(15,2),
        valor_desconto decimal(15,2), valor_gorjeta decimal(15,2), valor_liquido decimal(15,2),
        numero_pv string, numero_parcela int, {_LINEAGE_DDL}""",
    DEPOSITS: f"""
        id string, data_liquidacao date, total_liquido_esperado decimal(25,2),
        qtd_parcelas bigint, extrato_id bigint, valor_extrato decimal(25,2),
        diferenca decimal(25,2), match_status string, matched_at timestamp_ntz, {_AUDIT_DDL}""",
    SETTLED_DAYS: "data_liquidacao date, total_liquido_esperado decimal(25,2), qtd_parcelas bigint",
    MASTER: f"""
        nsu string, parcela string, data_venda date, valor_bruto_venda decimal(15,2),
        valor_liquido decimal(15,2), numero_total_parcelas string, portal_last_status string,
        portal_last_status_at timestamp_ntz, data_liquidacao_portal date, last_status string,
        antecipado boolean, data_antecipacao date, valor_antecipado decimal(15,2),
        data_prevista_pagamento date, deposito_diario_id string, remessa_bb date,
        linked_deposit_date date, has_reports boolean, {_AUDIT_DDL}""",
    ARCHIVE: "file_name string, arrived_at timestamp_ntz, raw_bytes binary, size_bytes bigint",
    WITHDRAWN: "file_name string",
}

INPUT_SCHEMAS = {
    "statement_files": "file_name string, arrived_at timestamp_ntz, raw_bytes binary",
    "file_listing": "file_path string, folder string, size_bytes bigint, modified_at timestamp_ntz",
    "extrato_juridica": """
        id bigint, datalancamento timestamp_ntz, valorlancamento decimal(15,2),
        textodescricaohistorico string""",
    "antecipacao_override": """
        nsu string, parcela string, data_antecipacao date, valor_antecipado decimal(15,2)""",
    "rate_cards": "card_id bigint, title string, taxas_json string",
    "brand_scenarios": """
        scenario_id bigint, monthly_fee decimal(15,2),
        edits array<struct<bandeira string, category string, rate_text string>>""",
}

SCHEMAS = {**WAREHOUSE_SCHEMAS, **INPUT_SCHEMAS}
