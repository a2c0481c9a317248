-- uses: export_clean
SELECT stage_name, row_number() OVER (PARTITION BY stage_name ORDER BY min(line_no))::INT AS list_position,
       customer_city, min(line_no) AS first_line_no, count(*) AS row_count
FROM (
    SELECT 'raw' AS stage_name, customer_city, line_no FROM order_export
    UNION ALL
    SELECT 'clean', customer_city, line_no FROM export_clean
)
GROUP BY stage_name, customer_city
QUALIFY list_position <= 20
