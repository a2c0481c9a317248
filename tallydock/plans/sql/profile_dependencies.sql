-- uses: export_columns, cleaned_cells
WITH pairs AS (
    SELECT k.column_name AS key_column, c.column_name
    FROM export_columns k JOIN export_columns c ON suffix(k.column_name, '_id') AND c.column_name <> k.column_name
), keys AS (
    SELECT k.column_name AS key_column, k.value, c.column_name, count(DISTINCT c.value) AS value_count
    FROM cleaned_cells k JOIN cleaned_cells c USING (line_no)
    WHERE suffix(k.column_name, '_id') AND k.value IS NOT NULL
    GROUP BY ALL
)
SELECT key_column, column_name, count(value) AS key_count, count(*) FILTER (value_count > 1) AS conflicting_keys,
       conflicting_keys = 0 AS dependency_holds
FROM pairs LEFT JOIN keys USING (key_column, column_name)
GROUP BY key_column, column_name
