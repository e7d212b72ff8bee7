SELECT reference_name, missing_value, count(*) AS orphan_count,
    min(created_at) AS first_loaded_at, max(created_at) AS last_loaded_at
FROM (
    SELECT 'store' AS reference_name, identificacao_loja AS missing_value, created_at
    FROM transacoes ANTI JOIN loja USING (identificacao_loja)
    UNION ALL
    SELECT 'product', codigo_produto, created_at
    FROM transacoes ANTI JOIN produto USING (codigo_produto)
    UNION ALL
    SELECT 'brand', codigo_bandeira, created_at
    FROM transacoes WHERE codigo_bandeira NOT IN ('Master', 'Visa', 'Elo')
    UNION ALL
    SELECT 'file', file_id, created_at
    FROM transacoes WHERE file_id NOT IN (SELECT id FROM controle_arquivos))
GROUP BY ALL
