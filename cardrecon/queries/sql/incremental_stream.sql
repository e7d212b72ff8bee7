-- uses: file_outcomes, loaded_files
SELECT file_name, family, status, rows_loaded, amount_loaded
FROM file_outcomes ANTI JOIN loaded_files USING (file_name)
