-- uses: tricard_accepted
SELECT date_trunc('month', dates['data_venda'])::DATE AS mes,
    coalesce(TRY_CAST(texts['numero_parcelas'] AS INT), 1) AS numero_parcelas,
    count(*) AS total_transacoes, sum(amounts['valor_bruto'])::DECIMAL(25,2) AS valor_total,
    (valor_total - sum(amounts['valor_liquido']))::DECIMAL(25,2) AS mdr_nominal,
    100 * mdr_nominal / nullif(valor_total, 0) AS mdr_percentual
FROM tricard_accepted
WHERE kind = 'VENDA'
GROUP BY mes, numero_parcelas
