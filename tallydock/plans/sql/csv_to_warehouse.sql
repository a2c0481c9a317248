-- uses: files_as_one_batch AS batch_lines, no_records AS held_records, screened_records, table_names
WITH partitions AS (
    SELECT table_name,
           unnest(if(table_name IN ('orders', 'shipments'), ['y2024', 'y2025', 'y2026', 'default'], ['all']))
               AS partition_name
    FROM table_names
)
SELECT table_name, partition_name, count(line_no) AS loaded_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM partitions LEFT JOIN (FROM screened_records WHERE reason IS NULL) USING (table_name, partition_name)
GROUP BY ALL
