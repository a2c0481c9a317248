-- uses: partition_orders, partition_shipments
SELECT 'orders' AS table_name, order_id AS record_id, order_date AS key_date, order_id, partition_name
FROM partition_orders
UNION ALL
SELECT 'shipments', shipment_id, ship_date, order_id, partition_name FROM partition_shipments
