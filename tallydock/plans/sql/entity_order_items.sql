-- uses: export_records
SELECT order_item_id, order_id, order_date, product_id, quantity, unit_price, line_total
FROM export_records
WHERE table_name = 'order_items'
