-- uses: export_records, table_columns, check_row_rules
WITH broken AS (
    SELECT table_name, line_no, column_name, rule_name = 'not_null' AS is_null
    FROM export_records JOIN check_row_rules USING (line_no)
), rules AS (
    SELECT table_name, 'not_null' AS constraint_type, column_name
    FROM table_columns
    WHERE column_name NOT IN ('email', 'customer_region', 'actual_delivery_date')
    UNION ALL
    VALUES ('products', 'check', 'unit_price'), ('orders', 'check', 'order_status'),
           ('order_items', 'check', 'quantity'), ('shipments', 'check', 'service_level'),
           ('shipments', 'check', 'delivery_status'), ('shipments', 'check', 'shipping_cost')
), links (table_name, constraint_type, column_name, parent) AS (
    VALUES ('orders', 'foreign_key', 'customer_id', 'customers'),
           ('orders', 'foreign_key', 'warehouse_id', 'warehouses'),
           ('order_items', 'foreign_key', 'product_id', 'products'),
           ('shipments', 'foreign_key', 'carrier_id', 'carriers'),
           ('shipments', 'advisory', 'order_id', 'orders')
), wanted AS (
    SELECT l.*, CASE parent
        WHEN 'customers' THEN customer_id WHEN 'warehouses' THEN warehouse_id WHEN 'products' THEN product_id
        WHEN 'carriers' THEN carrier_id ELSE order_id
    END AS parent_id
    FROM links l LEFT JOIN export_records USING (table_name)
)
SELECT r.*, count(b.line_no) AS violations
FROM rules r
LEFT JOIN broken b
    ON b.table_name = r.table_name AND b.column_name = r.column_name AND b.is_null = (r.constraint_type = 'not_null')
GROUP BY ALL
UNION ALL
SELECT table_name, 'primary_key', id_column, count(line_no) FILTER (
    record_id IS NULL OR table_name = 'orders' AND order_date IS NULL OR table_name = 'shipments' AND ship_date IS NULL
)
FROM (SELECT DISTINCT table_name, id_column FROM table_columns) LEFT JOIN export_records USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'carriers', 'unique', 'carrier_name', count(*)
FROM (
    FROM export_records WHERE table_name = 'carriers' QUALIFY count(carrier_name) OVER (PARTITION BY carrier_name) > 1
)
UNION ALL
SELECT w.table_name, w.constraint_type, w.column_name, count(w.parent_id) - count(p.record_id)
FROM wanted w LEFT JOIN export_records p ON p.table_name = w.parent AND p.record_id = w.parent_id
GROUP BY ALL
UNION ALL
SELECT 'order_items', 'foreign_key', 'order_id', count(*)
FROM (FROM export_records WHERE table_name = 'order_items' AND order_id IS NOT NULL AND order_date IS NOT NULL)
ANTI JOIN (FROM export_records WHERE table_name = 'orders') USING (order_id, order_date)
