-- uses: planned_files, accepted_reports, loaded_files
WITH loaded AS (FROM accepted_reports SEMI JOIN planned_files USING (file_name))
SELECT file_name, count(*) FILTER (is_leftover) AS leftover_rows,
    count(*) FILTER (is_final) AS final_rows,
    coalesce(sum(valor_bruto_venda) FILTER (is_final), 0)::DECIMAL(25,2) AS final_gross
FROM (
    SELECT file_name, valor_bruto_venda,
        file_id NOT IN (SELECT file_id FROM loaded_files) AS is_leftover,
        file_id IN (SELECT file_id FROM loaded_files)
            AND file_name NOT IN (SELECT file_name FROM loaded) AS is_final
    FROM transacoes
    UNION ALL
    SELECT file_name, valor_bruto_venda, false, true FROM loaded)
GROUP BY ALL
