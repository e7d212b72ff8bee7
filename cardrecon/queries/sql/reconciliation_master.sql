-- uses: newest_reports, newest_forecasts, winning_overrides
SELECT nsu, parcela, report.sale_date AS data_venda, report.valor_bruto_venda,
    report.net AS valor_liquido, report.numero_total_parcelas,
    report.tipo_lancamento AS portal_last_status, report.created_at AS portal_last_status_at,
    IF(portal_last_status = 'Liquidação Normal', report.data_lancamento, NULL)
        AS data_liquidacao_portal,
    IF(entry_count > 0, 'Antecipado', portal_last_status) AS last_status,
    entry_count IS NOT NULL AS antecipado, data_antecipacao, valor_antecipado,
    forecast.data_lancamento AS data_prevista_pagamento,
    regexp_replace(md5('deposito_diario|' || data_liquidacao_portal),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS deposito_diario_id,
    IF(antecipado, data_antecipacao, data_liquidacao_portal) AS remessa_bb
FROM newest_reports AS report
LEFT JOIN newest_forecasts AS forecast USING (nsu, parcela)
LEFT JOIN winning_overrides USING (nsu, parcela)
