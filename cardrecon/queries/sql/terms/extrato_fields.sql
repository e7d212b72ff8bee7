-- One row per EXTRATO detail and field: its text, its amount, and whether it obeys its rule.
-- uses: file_lines, extrato_layout
SELECT file_name, line_no, field_name, field_start, text,
    CASE WHEN form <> 'amount' THEN NULL
         WHEN text SIMILAR TO '[0-9]{3,}' THEN text::BIGINT * 0.01
         WHEN text SIMILAR TO '[0-9]+\.[0-9]*|\.[0-9]+' THEN text::DECIMAL(15,2)
         WHEN field_start BETWEEN 226 AND 269 AND text SIMILAR TO '[+-]([0-9]+\.?[0-9]*|\.[0-9]+)'
             THEN text::DECIMAL(15,2)
    END::DECIMAL(15,2) AS amount,
    CASE WHEN form = 'amount' THEN amount IS NOT NULL
         WHEN starts_with(field_name, 'data_') THEN
             text SIMILAR TO '[0-9]{8}' AND text[:4] <> '0000'
             AND try_strptime(text, '%Y%m%d') IS NOT NULL
         ELSE CASE field_name
             WHEN 'identificacao_loja' THEN text[2:] SIMILAR TO '[0-9]{14}'
             WHEN 'nsu_host_transacao' THEN text SIMILAR TO '[0-9]{12}'
             WHEN 'horario_transacao' THEN text SIMILAR TO '[0-9]{6}'
             WHEN 'tipo_lancamento' THEN text SIMILAR TO '[012]'
             WHEN 'tipo_produto' THEN text SIMILAR TO '[CDV]'
             WHEN 'meio_captura' THEN text SIMILAR TO '[1-689]'
             WHEN 'numero_parcela' THEN text SIMILAR TO '[0-9]{2}'
             WHEN 'numero_total_parcelas' THEN text SIMILAR TO '[0-9]{2}'
             WHEN 'nsu_host_parcela' THEN text SIMILAR TO '[0-9]{12}'
             WHEN 'banco' THEN length(text) = 3
             WHEN 'agencia' THEN length(text) = 6
             WHEN 'conta' THEN length(text) BETWEEN 1 AND 11
             WHEN 'codigo_bandeira' THEN text SIMILAR TO '00[127]'
             WHEN 'codigo_produto' THEN text SIMILAR TO '00[1-9]|01[0-3]'
             WHEN 'tipo_transacao' THEN text = '00'
             WHEN 'sigla_pais' THEN text = 'BRA'
             WHEN 'codigo_ec_venda' THEN length(text) = 9
             WHEN 'codigo_ec_pagamento' THEN length(text) = 9
             WHEN 'cnpj_ec_pagamento' THEN length(text) = 14
             WHEN 'indicador_deb_balance' THEN text IN ('D', '')
             WHEN 'indicador_reenvio' THEN text IN ('R', '')
             WHEN 'nsu_origem' THEN text SIMILAR TO '[0-9]{1,6}'
             WHEN 'sequencial_operacao_recebivel' THEN length(text) = 2
             WHEN 'tipo_operacao_recebivel' THEN text SIMILAR TO '[CGPRAFEU]?'
             WHEN 'nseq' THEN length(text) = 6
             ELSE true END
    END AS is_valid
FROM (
    SELECT *, line_text[field_start + 1:field_end] AS piece,
        regexp_replace(piece, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g')
            AS trimmed,
        IF(form = 'pad', lpad(trimmed, field_end - field_start, '0'), trimmed) AS text
    FROM file_lines, extrato_layout
    WHERE family = 'EXTRATO' AND part = 'detail')
