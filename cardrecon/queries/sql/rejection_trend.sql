-- uses: file_outcomes
SELECT *, file_count / sum(file_count) OVER (PARTITION BY mes, family) AS file_share
FROM (
    SELECT date_trunc('month', arrived_at)::DATE AS mes, family,
        coalesce(reason, 'accepted') AS outcome, count(*) AS file_count,
        sum(detail_count)::BIGINT AS detail_count
    FROM file_outcomes
    GROUP BY ALL)
