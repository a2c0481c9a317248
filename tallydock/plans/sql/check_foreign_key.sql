SELECT 'orders.customer' AS check_name, order_id AS record_id, order_date AS record_date, customer_id AS missing_id
FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
UNION ALL
SELECT 'orders.warehouse', order_id, order_date, warehouse_id
FROM stored_orders ANTI JOIN stored_warehouses USING (warehouse_id)
UNION ALL
SELECT 'order_items.order', order_item_id, order_date, order_id
FROM stored_order_items ANTI JOIN stored_orders USING (order_id, order_date)
UNION ALL
SELECT 'order_items.product', order_item_id, order_date, product_id
FROM stored_order_items ANTI JOIN stored_products USING (product_id)
UNION ALL
SELECT 'shipments.carrier', shipment_id, ship_date, carrier_id
FROM stored_shipments ANTI JOIN stored_carriers USING (carrier_id)
