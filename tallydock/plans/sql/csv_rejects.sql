-- uses: parsed_lines
SELECT file_name, line_text, reason, bad_columns FROM parsed_lines WHERE reason IS NOT NULL
