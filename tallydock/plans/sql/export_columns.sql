-- uses: table_columns
-- The data columns of a flat export.
SELECT DISTINCT column_name FROM table_columns
