-- uses: product_cells
WITH cards AS (
    SELECT card_id, IF(json_valid(taxas_json), taxas_json, 'null')::JSON AS body FROM rate_cards
), products AS (
    SELECT card_id, member.key AS codigo_produto, member.value AS body
    FROM (FROM cards WHERE json_type(body) = 'OBJECT') AS parent, json_each(parent.body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY card_id, member.key)
), entries AS (
    SELECT card_id, codigo_produto, member.key AS tipo_parcelamento, member.value AS body
    FROM (FROM products WHERE json_type(body) = 'OBJECT') AS parent,
        json_each(parent.body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY card_id, codigo_produto, member.key)
), rates AS (
    SELECT card_id, codigo_produto, tipo_parcelamento,
        IF(member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           TRY_CAST(member.value::VARCHAR AS DECIMAL(12,4)), NULL) AS rate
    FROM (FROM entries WHERE json_type(body) = 'OBJECT') AS parent, json_each(parent.body) AS member
    WHERE member.key = 'mdr_percentual'
    QUALIFY member.id = max(member.id) OVER (
        PARTITION BY card_id, codigo_produto, tipo_parcelamento)
), refused AS (
    SELECT card_id FROM cards WHERE json_type(body) <> 'OBJECT'
    UNION
    SELECT card_id FROM products WHERE json_type(body) <> 'OBJECT'
    UNION
    SELECT card_id FROM entries LEFT JOIN rates USING (card_id, codigo_produto, tipo_parcelamento)
    WHERE rate IS NULL
), impacts AS (
    SELECT card_id, coalesce(sum(total_transacoes), 0)::BIGINT AS repriced_sales,
        coalesce(sum(volume_total * rate * 0.01 - mdr_atual), 0)::DECIMAL(38,8) AS impacto_total,
        rank() OVER (ORDER BY impacto_total)::INT AS card_rank
    FROM (FROM cards ANTI JOIN refused USING (card_id))
    LEFT JOIN rates USING (card_id)
    LEFT JOIN product_cells USING (codigo_produto, tipo_parcelamento)
    GROUP BY card_id
)
SELECT card_id, card_rank IS NOT NULL AS is_valid, repriced_sales, impacto_total, card_rank
FROM cards LEFT JOIN impacts USING (card_id)
