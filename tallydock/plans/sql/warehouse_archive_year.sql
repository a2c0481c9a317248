SELECT table_name, record_id, record_date, if(moves, 'archive', 'live') AS stored_in
FROM (
    SELECT 'orders', order_id, order_date, year(order_date) = 2024 FROM stored_orders
    UNION ALL
    SELECT 'order_items', order_item_id, order_date, year(order_date) = 2024 FROM stored_order_items
    UNION ALL
    SELECT 'shipments', shipment_id, ship_date, bool_and(year(coalesce(order_date, ship_date)) = 2024)
    FROM stored_shipments LEFT JOIN stored_orders USING (order_id)
    GROUP BY shipment_id, ship_date
) AS records (table_name, record_id, record_date, moves)
