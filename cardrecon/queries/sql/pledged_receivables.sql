-- uses: open_instalments
SELECT identificacao_loja, due_month, sum(net)::DECIMAL(25,2) AS open_net,
    coalesce(sum(instalments) FILTER (is_pledged), 0)::BIGINT AS pledged_count,
    coalesce(sum(amount) FILTER (is_pledged), 0)::DECIMAL(25,2) AS pledged_amount,
    (open_net - pledged_amount)::DECIMAL(25,2) AS free_net,
    coalesce(list({'code': code, 'amount': amount} ORDER BY code) FILTER (code <> ''), []) AS by_code
FROM (
    SELECT identificacao_loja, date_trunc('month', data_lancamento)::DATE AS due_month,
        tipo_operacao_recebivel AS code,
        tipo_operacao_recebivel IN ('C', 'G', 'P', 'R', 'A', 'F', 'E', 'U') AS is_pledged,
        sum(net) AS net, count(*) AS instalments, sum(valor_operacao_recebivel) AS amount
    FROM open_instalments
    GROUP BY identificacao_loja, due_month, tipo_operacao_recebivel)
GROUP BY identificacao_loja, due_month
