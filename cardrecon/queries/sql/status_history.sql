-- uses: reports
WITH flagged AS (
    SELECT *, (tipo_lancamento, data_lancamento, net) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY nsu, parcela ORDER BY version)
            AS is_change
    FROM reports
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY nsu, parcela ORDER BY version)::INT AS state_no
    FROM flagged
), states AS (
    SELECT nsu, parcela, state_no, tipo_lancamento, data_lancamento, net AS valor_liquido,
        count(*) AS report_count, min(created_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY nsu, parcela ORDER BY state_no) AS valid_to
FROM states
