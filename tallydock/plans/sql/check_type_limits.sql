-- uses: export_cells
SELECT line_no, column_name, 'too_long' AS rule_name, length(trim(value, WHITE_SPACE))::INT AS text_length
FROM export_cells
WHERE text_length > CASE
    WHEN column_name IN ('order_status', 'service_level', 'delivery_status') THEN 20
    WHEN column_name IN ('customer_region', 'customer_country') THEN 50
    WHEN column_name IN ('category', 'customer_city') THEN 100
    WHEN column_name IN ('product_name', 'email') THEN 255
    ELSE 150
END
UNION ALL
SELECT line_no, column_name, 'too_large', NULL
FROM (SELECT *, try_cast(value AS DECIMAL(38, 2)) AS number FROM export_cells)
WHERE CASE
    WHEN column_name = 'quantity' THEN number NOT BETWEEN -2147483648 AND 2147483647
    WHEN column_name IN ('unit_price', 'shipping_cost') THEN abs(number) >= 100000000
    WHEN column_name = 'line_total' THEN abs(number) >= 10000000000
END
