-- uses: table_names, export_records
SELECT table_name, count(line_no) AS row_count FROM table_names LEFT JOIN export_records USING (table_name) GROUP BY ALL
