-- The first of each group of export rows that are equal in all data columns.
SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM order_export GROUP BY ALL
