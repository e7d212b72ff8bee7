-- One row per TRICARD header and detail, with maps from field names to texts, amounts and dates.
-- uses: file_lines, tricard_layout
SELECT file_name, kind, line_no, part,
    map_from_entries(list((field_name, text))) AS texts,
    map_from_entries(list((field_name, amount))) AS amounts,
    map_from_entries(list((field_name, day))) AS dates,
    bool_and(CASE WHEN field_name IN ('data_venda', 'data_lancamento', 'data_vencimento')
                      THEN day IS NOT NULL
                  WHEN form = 'int' THEN text SIMILAR TO '([+-]?[0-9]+)?'
                  ELSE true END) AS is_valid
FROM (
    SELECT *, line_text[field_start + 1:field_end] AS piece,
        regexp_replace(piece, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g')
            AS trimmed,
        CASE WHEN is_optional AND length(line_text) <= field_end THEN NULL
             WHEN form = 'raw' THEN piece
             ELSE trimmed END AS text,
        IF(form = 'amount' AND text SIMILAR TO '[+-]?[0-9]+', text::BIGINT * 0.01, 0)::DECIMAL(15,2)
            AS amount,
        IF(text SIMILAR TO '[0-9]{8}' AND text[5:] <> '0000',
           try_strptime(text, '%d%m%Y')::DATE, NULL) AS day
    FROM file_lines JOIN tricard_layout ON code = line_text[:3]
    WHERE family = 'TRICARD' AND part IS NOT NULL)
GROUP BY file_name, kind, line_no, part
