SELECT row_number() OVER (ORDER BY min(line_no))::INT AS list_position, order_status,
       min(line_no) AS first_line_no, count(*) AS row_count
FROM order_export
GROUP BY order_status
QUALIFY list_position <= 20
