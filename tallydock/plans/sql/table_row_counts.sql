-- uses: table_names, stored_records
SELECT table_name, count(record_id) AS row_count
FROM table_names LEFT JOIN stored_records USING (table_name)
GROUP BY ALL
