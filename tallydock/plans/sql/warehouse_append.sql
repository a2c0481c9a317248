-- uses: export_as_batch AS batch_lines, unstored_records AS checked_records, stored_records AS held_records
-- uses: screened_records, table_row_counts
SELECT table_name, row_count AS stored_rows,
       count(*) FILTER (reason = 'invalid') AS invalid_rows,
       (SELECT count(*) FROM all_records r WHERE r.table_name = t.table_name)
           - count(line_no) + count(*) FILTER (reason = 'duplicate_name') AS duplicate_rows,
       count(*) FILTER (reason LIKE 'no_%') AS orphan_rows,
       count(line_no) - count(reason) AS appended_rows,
       stored_rows + appended_rows AS final_rows
FROM table_row_counts t LEFT JOIN screened_records USING (table_name)
GROUP BY table_name, row_count
