-- uses: parsed_lines
-- The parsed rows of each CSV file as a batch of its own.
SELECT file_name AS batch, * EXCLUDE (file_name, line_text, reason, bad_columns) FROM parsed_lines WHERE reason IS NULL
