-- uses: export_records, entity_orders
SELECT i.order_item_id, i.order_id, i.order_date, h.order_date AS header_date, i.line_no
FROM export_records i JOIN entity_orders h USING (order_id)
WHERE i.table_name = 'order_items' AND i.order_date IS NOT NULL AND i.order_date IS DISTINCT FROM h.order_date
