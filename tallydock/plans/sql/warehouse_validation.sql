-- uses: check_foreign_key, table_row_counts
WITH declared AS (
    SELECT unnest([
        'orders.customer', 'orders.warehouse', 'order_items.product', 'order_items.order', 'shipments.carrier'
    ]) AS check_name
), checks AS (
    SELECT check_name, true AS is_blocking, count(record_id) AS violations
    FROM declared LEFT JOIN check_foreign_key USING (check_name)
    GROUP BY check_name
    UNION ALL
    SELECT 'shipments.order', false, count(*) FROM stored_shipments ANTI JOIN stored_orders USING (order_id)
    UNION ALL
    SELECT 'orders.has_items', false, count(*)
    FROM stored_orders ANTI JOIN stored_order_items USING (order_id, order_date)
    UNION ALL
    SELECT 'orders.has_shipment', false, count(*)
    FROM stored_orders ANTI JOIN stored_shipments USING (order_id)
    WHERE order_status = 'Completed'
    UNION ALL
    SELECT 'orders.single_date', false, count(*)
    FROM (FROM stored_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL
    SELECT 'shipments.single_date', false, count(*)
    FROM (FROM stored_shipments QUALIFY count(*) OVER (PARTITION BY shipment_id) > 1)
)
SELECT check_name, is_blocking, row_count AS checked_rows, violations
FROM checks JOIN table_row_counts ON table_name = split_part(check_name, '.', 1)
