-- Each side is a row of intervals on one axis of money, closed by an endless one without a date.
-- uses: expected_deposits, bank_days
WITH owed AS (
    SELECT day, sum(amount) OVER (ORDER BY day NULLS LAST) AS upper, upper - amount AS lower
    FROM (SELECT data_liquidacao AS day, total_liquido_esperado AS amount FROM expected_deposits
          UNION ALL SELECT NULL, 1e22::DECIMAL(25,2))
    WHERE amount > 0
), paid AS (
    SELECT day, sum(amount) OVER (ORDER BY day NULLS LAST) AS upper, upper - amount AS lower
    FROM (SELECT bank_date AS day, valor_extrato AS amount FROM bank_days
          UNION ALL SELECT NULL, 1e22::DECIMAL(25,2))
    WHERE amount > 0
)
SELECT owed.day AS deposit_date, paid.day AS bank_date,
    (least(owed.upper, paid.upper) - greatest(owed.lower, paid.lower))::DECIMAL(25,2) AS amount,
    (paid.day - owed.day)::INT AS lag_days
FROM owed JOIN paid ON owed.lower < paid.upper AND paid.lower < owed.upper
WHERE owed.day IS NOT NULL OR paid.day IS NOT NULL
