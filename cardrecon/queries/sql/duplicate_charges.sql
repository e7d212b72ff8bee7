-- uses: newest_sales
SELECT nsu, lag(nsu) OVER alike AS previous_nsu, identificacao_loja, valor_bruto_venda, sold_at,
    date_diff('second', lag(sold_at) OVER alike, sold_at) AS gap_seconds
FROM (
    SELECT *, sale_date + strptime(horario_transacao, '%H%M%S')::TIME AS sold_at
    FROM newest_sales
    WHERE horario_transacao SIMILAR TO '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]'
        AND numero_cartao NOT SIMILAR TO '0*')
WINDOW alike AS (
    PARTITION BY identificacao_loja, numero_cartao, valor_bruto_venda ORDER BY sold_at, nsu)
QUALIFY gap_seconds <= 120
