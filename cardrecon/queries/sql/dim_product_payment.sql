-- uses: accepted_reports
SELECT 'produto' AS dimension_name, codigo_produto AS codigo,
    coalesce(descricao, codigo_produto) AS descricao, id IS NULL AS inserted,
    count(line_no) AS detail_count
FROM produto FULL JOIN accepted_reports USING (codigo_produto)
GROUP BY ALL
UNION ALL
SELECT 'pagamento', codigo_bandeira, 'Normal', true, count(*)
FROM accepted_reports
GROUP BY codigo_bandeira
