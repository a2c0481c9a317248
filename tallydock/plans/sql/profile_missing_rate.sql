-- uses: export_cells
-- Ratios are rounded in integers here and in the other files, because DuckDB divides decimals as doubles.
SELECT count(DISTINCT line_no) AS row_count, count(*) - count(value) AS missing_cells,
       ((20000 * missing_cells + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(18, 2) AS missing_per_100_rows,
       ((20000 * missing_cells + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(18, 2) AS missing_cell_pct
FROM export_cells
