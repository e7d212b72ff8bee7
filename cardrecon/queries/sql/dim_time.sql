-- uses: accepted_reports
SELECT data, dayname(data) AS dia_semana, month(data)::INT AS mes, year(data)::INT AS ano,
    bool_and(is_new) AS inserted
FROM (
    SELECT data_transacao::DATE AS data, false AS is_new FROM transacoes
    UNION ALL
    SELECT data_transacao::DATE, true FROM accepted_reports)
GROUP BY data
