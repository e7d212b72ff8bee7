-- uses: reports, winning_overrides
WITH seen AS (
    SELECT nsu, parcela, pass,
        arg_max(net, version) AS net, arg_max(tipo_lancamento, version) AS status,
        IF(status = 'Liquidação Normal', arg_max(data_lancamento, version), NULL) AS settled_on,
        arg_max(data_lancamento, version) FILTER (tipo_lancamento = 'Previsão') AS forecast_for
    FROM (
        SELECT *, 1 AS pass FROM reports WHERE created_at < DATE '2025-04-01'
        UNION ALL
        SELECT *, 2 FROM reports WHERE created_at >= DATE '2024-07-01')
    GROUP BY nsu, parcela, pass
), merged AS (
    SELECT nsu, parcela, max(pass) AS last_pass, arg_max(net, pass) AS valor_liquido,
        arg_max(status, pass) AS portal_last_status,
        arg_max_null(settled_on, pass) AS data_liquidacao_portal,
        arg_max(forecast_for, pass) AS data_prevista_pagamento,
        arg_max(settled_on, pass) AS linked_deposit_date
    FROM seen
    GROUP BY ALL
), dated AS (
    SELECT nsu, parcela, {'day': data_antecipacao, 'amount': valor_antecipado} AS dated_entry
    FROM antecipacao_override
    WHERE data_antecipacao IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nsu, parcela ORDER BY data_antecipacao DESC, valor_antecipado DESC NULLS LAST)
), overridden AS (
    SELECT merged.*,
        CASE WHEN dated_entry IS NOT NULL THEN dated_entry
             WHEN last_pass = 1 AND entry_count > 0
                 THEN {'day': data_antecipacao, 'amount': valor_antecipado} END AS entry
    FROM merged
    LEFT JOIN dated USING (nsu, parcela)
    LEFT JOIN winning_overrides USING (nsu, parcela)
)
SELECT nsu, parcela, valor_liquido, portal_last_status,
    IF(entry IS NOT NULL, 'Antecipado', portal_last_status) AS last_status, data_liquidacao_portal,
    entry IS NOT NULL AS antecipado, entry.day AS data_antecipacao,
    entry.amount AS valor_antecipado, data_prevista_pagamento, linked_deposit_date,
    IF(antecipado, data_antecipacao, data_liquidacao_portal) AS remessa_bb
FROM overridden
