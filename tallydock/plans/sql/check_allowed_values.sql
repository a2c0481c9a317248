-- uses: export_cells
SELECT line_no, column_name, 'allowed_values' AS rule_name, trim(value, WHITE_SPACE) AS bad_value
FROM export_cells
WHERE CASE column_name
    WHEN 'order_status' THEN bad_value NOT IN ('Completed', 'Processing', 'Cancelled')
    WHEN 'service_level' THEN bad_value NOT IN ('Standard', 'Express', 'Overnight', 'Freight')
    WHEN 'delivery_status' THEN bad_value NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled')
END
