-- uses: listed_files
SELECT * FROM listed_files
