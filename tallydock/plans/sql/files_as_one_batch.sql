-- uses: parsed_lines
-- The parsed rows of all CSV files, in name order, as a single batch.
SELECT '' AS batch, row_number() OVER (ORDER BY file_name, line_no) AS line_no,
       * EXCLUDE (file_name, line_no, line_text, reason, bad_columns)
FROM parsed_lines
WHERE reason IS NULL
