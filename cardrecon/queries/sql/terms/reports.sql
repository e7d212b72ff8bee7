-- Every report with its business terms. `version` grows in the order of loading.
SELECT *,
    nsu_host_transacao AS nsu,
    numero_parcela AS parcela,
    data_transacao::DATE AS sale_date,
    date_trunc('month', data_transacao)::DATE AS sale_month,
    valor_bruto_venda - valor_liquido_venda AS sale_fee,
    IF(numero_total_parcelas IN ('0', '1', ''), valor_liquido_venda, valor_liquido_parcela) AS net,
    IF(numero_total_parcelas > '01', 'parcelado', 'a_vista') AS tipo_parcelamento,
    IF(regexp_full_match(numero_total_parcelas, '[0-9]{1,2}'),
       greatest(TRY_CAST(numero_total_parcelas AS INT), 1), 1) AS payment_count,
    row_number() OVER (ORDER BY created_at, data_geracao, file_name, line_no, id) AS version
FROM transacoes
