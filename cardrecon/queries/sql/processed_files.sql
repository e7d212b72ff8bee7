-- uses: loaded_files
SELECT * FROM loaded_files
