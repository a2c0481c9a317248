-- uses: export_clean
SELECT raw.customer_city AS raw_city, clean.customer_city, raw.row_count
FROM (SELECT customer_city, min(line_no) AS line_no, count(*) AS row_count FROM order_export GROUP BY ALL) raw
JOIN export_clean clean USING (line_no)
