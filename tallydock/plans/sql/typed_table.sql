-- uses: export_as_batch AS batch_lines, checked_records
SELECT order_item_id, order_id, order_date, product_id, quantity::INT AS quantity,
       unit_price::DECIMAL(10, 2) AS unit_price, line_total::DECIMAL(12, 2) AS line_total
FROM checked_records
WHERE table_name = 'order_items' AND is_valid
