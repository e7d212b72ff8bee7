-- uses: opened_files, tricard_cut
SELECT file_name, opened_files.kind, part IS NOT NULL AS has_header,
    dates['data_emissao'] AS data_emissao,
    texts['literal'] AS literal,
    texts['nome_comercial'] AS nome_comercial,
    texts['seq_movimento'] AS seq_movimento,
    texts['pv_grupo'] AS pv_grupo,
    texts['tipo_processamento'] AS tipo_processamento,
    texts['versao'] AS versao
FROM opened_files LEFT JOIN (FROM tricard_cut WHERE part = 'header') USING (file_name)
WHERE family = 'TRICARD'
