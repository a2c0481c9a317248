-- uses: merged_records, table_names
SELECT table_name,
       count(reason) AS rejected_rows,
       count(*) FILTER (is_accepted AND NOT is_stored) AS inserted_rows,
       count(*) FILTER (is_accepted AND is_same) AS unchanged_rows,
       count(*) FILTER (is_accepted AND is_stored AND NOT is_same) AS updated_rows,
       count(*) FILTER (is_accepted OR is_stored) AS final_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM table_names LEFT JOIN merged_records USING (table_name)
GROUP BY ALL
