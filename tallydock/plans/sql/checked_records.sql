-- uses: first_lines
-- Each record with whether it meets its table's row rules, its amount and its partition.
SELECT *,
       record_id IS NOT NULL AND coalesce(CASE table_name
           WHEN 'warehouses' THEN
               length(warehouse_name) <= 150 AND length(warehouse_city) <= 150 AND length(warehouse_region) <= 150
           WHEN 'carriers' THEN length(carrier_name) <= 150
           WHEN 'products' THEN
               length(product_name) <= 255 AND length(category) <= 100 AND unit_price BETWEEN 0 AND 99999999.99
           WHEN 'customers' THEN
               length(customer_name) <= 150 AND length(coalesce(email, '')) <= 255 AND length(customer_city) <= 100
               AND length(coalesce(customer_region, '')) <= 50 AND length(customer_country) <= 50
           WHEN 'orders' THEN
               customer_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date IS NOT NULL
               AND order_status IN ('Completed', 'Processing', 'Cancelled')
           WHEN 'order_items' THEN
               order_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
               AND quantity BETWEEN 1 AND 2147483647 AND abs(unit_price) < 100000000 AND abs(line_total) < 10000000000
           WHEN 'shipments' THEN
               order_id IS NOT NULL AND carrier_id IS NOT NULL
               AND ship_date IS NOT NULL AND expected_delivery_date IS NOT NULL
               AND service_level IN ('Standard', 'Express', 'Overnight', 'Freight')
               AND delivery_status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled')
               AND shipping_cost BETWEEN 0 AND 99999999.99
       END, false) AS is_valid,
       CASE table_name
           WHEN 'products' THEN unit_price WHEN 'order_items' THEN line_total WHEN 'shipments' THEN shipping_cost
       END AS amount,
       CASE table_name WHEN 'orders' THEN order_date WHEN 'shipments' THEN ship_date END AS key_date,
       CASE
           WHEN table_name NOT IN ('orders', 'shipments') THEN 'all'
           WHEN year(key_date) BETWEEN 2024 AND 2026 THEN 'y' || year(key_date)
           ELSE 'default'
       END AS partition_name
FROM first_lines
