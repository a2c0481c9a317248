-- uses: export_as_batch AS batch_lines, no_records AS held_records, screened_records, table_names
SELECT table_name, count(line_no) - count(reason) AS loaded_rows, count(reason) AS quarantined_rows,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS amount_total
FROM table_names LEFT JOIN screened_records USING (table_name)
GROUP BY ALL
