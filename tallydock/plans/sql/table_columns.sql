-- The columns of each warehouse table, beside the table's own id.
SELECT table_name, names[1] AS id_column, unnest(names) AS column_name
FROM (VALUES
    ('warehouses', ['warehouse_id', 'warehouse_name', 'warehouse_city', 'warehouse_region']),
    ('carriers', ['carrier_id', 'carrier_name']),
    ('products', ['product_id', 'product_name', 'category', 'unit_price']),
    ('customers', ['customer_id', 'customer_name', 'email', 'customer_city', 'customer_region', 'customer_country']),
    ('orders', ['order_id', 'customer_id', 'warehouse_id', 'order_date', 'order_status']),
    ('order_items', ['order_item_id', 'order_id', 'order_date', 'product_id', 'quantity', 'unit_price', 'line_total']),
    ('shipments', ['shipment_id', 'order_id', 'carrier_id', 'service_level', 'ship_date', 'expected_delivery_date',
                   'actual_delivery_date', 'delivery_status', 'shipping_cost'])
) AS declared (table_name, names)
