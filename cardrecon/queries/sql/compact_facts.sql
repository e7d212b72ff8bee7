-- uses: loaded_files
SELECT date_trunc('month', data_transacao)::DATE AS mes, file_id,
    count(*) AS report_count,
    sum(valor_bruto_venda)::DECIMAL(25,2) AS gross_total,
    min(data_transacao)::DATE AS first_sale,
    max(data_transacao)::DATE AS last_sale,
    max(updated_at) AS last_updated_at
FROM transacoes SEMI JOIN loaded_files USING (file_id)
GROUP BY ALL
