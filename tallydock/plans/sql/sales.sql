-- The items of orders that are not cancelled, with their order, hub and product.
SELECT order_id, order_date, year(order_date)::INT AS order_year, customer_id, warehouse_id, warehouse_region,
       product_id, product_name, category, quantity, line_total
FROM stored_order_items
JOIN stored_orders USING (order_id, order_date)
LEFT JOIN stored_warehouses USING (warehouse_id)
LEFT JOIN stored_products USING (product_id)
WHERE order_status <> 'Cancelled'
