SELECT 'wrong_line_total' AS check_name, order_item_id AS record_id, order_date AS record_date
FROM stored_order_items
WHERE line_total <> quantity * unit_price::DECIMAL(28, 2)
UNION ALL
SELECT 'shipped_before_order', shipment_id, ship_date
FROM stored_shipments s
WHERE ship_date < (SELECT min(order_date) FROM stored_orders o WHERE o.order_id = s.order_id)
UNION ALL
SELECT 'delivered_before_shipped', shipment_id, ship_date FROM stored_shipments WHERE actual_delivery_date < ship_date
UNION ALL
SELECT 'delivered_without_date', shipment_id, ship_date
FROM stored_shipments
WHERE delivery_status = 'Delivered' AND actual_delivery_date IS NULL
