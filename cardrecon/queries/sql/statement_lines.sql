-- uses: file_lines
SELECT file_name, line_no, is_last, line_text FROM file_lines
