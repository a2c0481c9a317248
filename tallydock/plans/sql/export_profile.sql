-- uses: profile_missing_rate, drop_duplicate_rows
SELECT row_count, 29 AS column_count, row_count - (SELECT count(*) FROM drop_duplicate_rows) AS duplicate_rows,
       missing_cells, missing_per_100_rows, missing_cell_pct
FROM profile_missing_rate
