-- uses: cleaned_lines
-- Per batch, table and id, the cleaned line with the lowest number.
SELECT *
FROM cleaned_lines, LATERAL (
    VALUES ('warehouses', warehouse_id), ('carriers', carrier_id), ('products', product_id),
           ('customers', customer_id), ('orders', order_id), ('order_items', order_item_id), ('shipments', shipment_id)
) AS ids (table_name, record_id)
QUALIFY line_no = min(line_no) OVER (PARTITION BY batch, table_name, record_id)
