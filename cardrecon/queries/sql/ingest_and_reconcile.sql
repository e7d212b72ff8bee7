-- uses: planned_files, accepted_reports, newest_reports, bank_days
WITH loaded AS (
    SELECT *, TIMESTAMP '2025-11-01 12:00:00' AS created_at
    FROM accepted_reports SEMI JOIN planned_files USING (file_name)
), facts AS (
    FROM loaded UNION ALL BY NAME FROM transacoes ANTI JOIN loaded USING (file_name)
), instalments AS (
    SELECT nsu_host_transacao AS nsu, numero_parcela AS parcela,
        tipo_lancamento AS portal_last_status,
        IF(numero_total_parcelas IN ('0', '1', ''), valor_liquido_venda, valor_liquido_parcela)
            AS valor_liquido,
        IF(tipo_lancamento = 'Liquidação Normal', data_lancamento, NULL) AS data_liquidacao_portal
    FROM facts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nsu_host_transacao, numero_parcela
        ORDER BY created_at DESC, data_geracao DESC, file_name DESC, line_no DESC, id DESC)
)
SELECT nsu, parcela, newest_reports.tipo_lancamento AS status_before, portal_last_status,
    IF(has_override, 'Antecipado', portal_last_status) AS last_status,
    valor_liquido, data_liquidacao_portal,
    CASE WHEN data_liquidacao_portal IS NULL THEN NULL
         WHEN bank_date IS NULL THEN 'sem_extrato'
         WHEN abs(sum(valor_liquido) OVER (PARTITION BY data_liquidacao_portal) - valor_extrato)
             < 0.02 THEN 'ok'
         ELSE 'divergente' END AS match_status
FROM instalments
LEFT JOIN newest_reports USING (nsu, parcela)
LEFT JOIN (SELECT DISTINCT nsu, parcela, true AS has_override FROM antecipacao_override)
    USING (nsu, parcela)
LEFT JOIN bank_days ON bank_date = data_liquidacao_portal
