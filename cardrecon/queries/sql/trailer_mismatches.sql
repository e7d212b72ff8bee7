-- uses: extrato_envelopes
SELECT file_name,
    IF(total_registros SIMILAR TO '[0-9]+', total_registros::BIGINT, NULL) AS stated_count,
    line_count
FROM extrato_envelopes
WHERE total_registros IS NOT NULL AND stated_count IS DISTINCT FROM line_count
