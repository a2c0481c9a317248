-- uses: export_as_batch AS batch_lines, stored_records AS held_records, screened_records
-- The export's records beside the stored rows with the same key.
WITH incoming AS (
    SELECT table_name, record_id, key_date, amount, reason, CASE table_name
        WHEN 'warehouses' THEN [warehouse_name, warehouse_city, warehouse_region]
        WHEN 'carriers' THEN [carrier_name]
        WHEN 'products' THEN [product_name, category, unit_price::TEXT]
        WHEN 'customers' THEN [customer_name, email, customer_city, customer_region, customer_country]
        WHEN 'orders' THEN [customer_id::TEXT, warehouse_id::TEXT, order_status]
        WHEN 'order_items' THEN
            [order_id::TEXT, order_date::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT, line_total::TEXT]
        ELSE [order_id::TEXT, carrier_id::TEXT, service_level, expected_delivery_date::TEXT, actual_delivery_date::TEXT,
              delivery_status, shipping_cost::TEXT]
    END AS content
    FROM screened_records
)
SELECT coalesce(i.table_name, h.table_name) AS table_name, i.reason,
       h.table_name IS NOT NULL AS is_stored, i.table_name IS NOT NULL AND i.reason IS NULL AS is_accepted,
       i.content IS NOT DISTINCT FROM h.content AS is_same, if(is_accepted, i.amount, h.amount) AS amount
FROM incoming i
FULL JOIN held_records h
    ON h.table_name = i.table_name AND h.record_id = i.record_id AND h.key_date IS NOT DISTINCT FROM i.key_date
