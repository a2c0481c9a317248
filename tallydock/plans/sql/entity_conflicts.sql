-- uses: cleaned_cells, table_columns
SELECT table_name, record_id, column_name, count(*) AS value_count,
       min(line_no) AS kept_line_no, list(line_no ORDER BY line_no)[2] AS conflict_line_no
FROM (
    SELECT t.table_name, k.value::BIGINT AS record_id, t.column_name, c.value, min(c.line_no) AS line_no
    FROM table_columns t
    JOIN cleaned_cells k ON k.column_name = t.id_column AND k.value IS NOT NULL
    JOIN cleaned_cells c ON c.column_name = t.column_name AND c.line_no = k.line_no
    GROUP BY ALL
)
GROUP BY ALL
HAVING value_count > 1
