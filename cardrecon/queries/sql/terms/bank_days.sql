-- The card credits of each calendar day.
SELECT datalancamento::DATE AS bank_date, count(*) AS entry_count, min(id) AS extrato_id,
    sum(valorlancamento)::DECIMAL(25,2) AS valor_extrato
FROM extrato_juridica
WHERE datalancamento IS NOT NULL
    AND contains(textodescricaohistorico, 'Triangulo')
    AND NOT contains(textodescricaohistorico, 'Antecipação')
GROUP BY ALL
