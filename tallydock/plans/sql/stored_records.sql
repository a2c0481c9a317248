-- The rows of the seven stored tables in one shape, with the values outside the key as text.
SELECT 'warehouses' AS table_name, warehouse_id AS record_id, NULL::DATE AS key_date, NULL::DECIMAL(18, 2) AS amount,
       [warehouse_name, warehouse_city, warehouse_region] AS content
FROM stored_warehouses
UNION ALL
SELECT 'carriers', carrier_id, NULL, NULL, [carrier_name] FROM stored_carriers
UNION ALL
SELECT 'products', product_id, NULL, unit_price, [product_name, category, unit_price::TEXT] FROM stored_products
UNION ALL
SELECT 'customers', customer_id, NULL, NULL, [customer_name, email, customer_city, customer_region, customer_country]
FROM stored_customers
UNION ALL
SELECT 'orders', order_id, order_date, NULL, [customer_id::TEXT, warehouse_id::TEXT, order_status] FROM stored_orders
UNION ALL
SELECT 'order_items', order_item_id, NULL, line_total,
       [order_id::TEXT, order_date::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT, line_total::TEXT]
FROM stored_order_items
UNION ALL
SELECT 'shipments', shipment_id, ship_date, shipping_cost,
       [order_id::TEXT, carrier_id::TEXT, service_level, expected_delivery_date::TEXT, actual_delivery_date::TEXT,
        delivery_status, shipping_cost::TEXT]
FROM stored_shipments
