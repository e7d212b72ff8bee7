-- Header and trailer of each EXTRATO file, and the first thing that is wrong with them.
-- uses: opened_files
SELECT file_name,
    header[3:8] AS versao_layout,
    header[9:16] AS data_geracao,
    header[17:22] AS hora_geracao,
    header[23:28] AS id_movimento,
    regexp_replace(header[29:58], '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g')
        AS nome_admin,
    header[59:62] AS remetente,
    header[63:71] AS destinatario,
    header[72:72] AS tipo_processamento,
    header[73:78] AS nseq_registro,
    trailer[3:8] AS total_registros,
    trailer[9:14] AS trailer_nseq,
    len(lines) AS line_count,
    CASE WHEN header IS NULL THEN 'no_header'
         WHEN trailer IS NULL THEN 'no_trailer'
         WHEN versao_layout <> '002.0a' THEN 'layout'
         WHEN destinatario <> '000074120' THEN 'recipient'
         ELSE 'ok' END AS verdict
FROM (
    SELECT *, IF(lines[1][:2] = 'A0', lines[1], NULL) AS header,
        IF(lines[-1][:2] = 'A9', lines[-1], NULL) AS trailer
    FROM opened_files
    WHERE family = 'EXTRATO')
