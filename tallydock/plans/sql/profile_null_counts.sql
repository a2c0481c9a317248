-- uses: export_columns, export_cells, cleaned_cells
SELECT column_name, count(line_no) - count(value) AS nulls_raw,
       count(*) FILTER (stripped = '') AS blank_values,
       count(*) FILTER (stripped NOT IN ('', value)) AS padded_values,
       (SELECT count(*) - count(c.value) FROM cleaned_cells c WHERE c.column_name = e.column_name) AS nulls_clean
FROM export_columns e LEFT JOIN (SELECT *, trim(value, WHITE_SPACE) AS stripped FROM export_cells) USING (column_name)
GROUP BY column_name
