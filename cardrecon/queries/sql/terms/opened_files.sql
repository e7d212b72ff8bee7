-- Each downloaded file with its family, kind and lines. Casting bytes to text writes all but
-- printable ASCII as \xNN; turning those into code points decodes Latin-1.
SELECT file_name, arrived_at,
    CASE WHEN contains(file_name, 'TRICARD') THEN 'TRICARD'
         WHEN contains(file_name, 'EXTRATO') THEN 'EXTRATO' END AS family,
    CASE WHEN NOT contains(file_name, 'TRICARD') THEN NULL
         WHEN contains(file_name, '_VENDA.') THEN 'VENDA'
         WHEN contains(file_name, '_FINANCEIRO.') THEN 'FINANCEIRO'
         WHEN contains(file_name, '_SALDO.') THEN 'SALDO' END AS kind,
    IF(pieces[-1] = '', array_pop_back(pieces), pieces) AS lines
FROM (
    SELECT *, regexp_split_to_array(array_to_string(list_transform(
        string_split(raw_bytes::VARCHAR, '\x'),
        lambda piece, n: IF(n = 1, piece, chr(('0x' || piece[:2])::INT) || piece[3:])
    ), ''), '\r\n|\r|\n') AS pieces
    FROM statement_files)
