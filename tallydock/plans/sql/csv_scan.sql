-- uses: parsed_lines
SELECT * EXCLUDE (line_no, line_text, reason, bad_columns) FROM parsed_lines WHERE reason IS NULL
