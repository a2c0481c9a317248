SELECT order_item_id, order_id, order_date, order_status,
       customer_id, customer_name, email, customer_city, customer_region, customer_country,
       warehouse_id, warehouse_name, warehouse_city, warehouse_region,
       product_id, product_name, category, i.unit_price, quantity, line_total,
       shipment_id, carrier_id, carrier_name, service_level,
       ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost
FROM stored_order_items i
LEFT JOIN stored_orders USING (order_id, order_date)
LEFT JOIN stored_shipments USING (order_id)
LEFT JOIN stored_customers USING (customer_id)
LEFT JOIN stored_warehouses USING (warehouse_id)
LEFT JOIN stored_products USING (product_id)
LEFT JOIN stored_carriers USING (carrier_id)
