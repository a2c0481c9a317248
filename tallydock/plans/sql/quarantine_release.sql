-- uses: both_exports AS batch_lines, no_records AS held_records, screened_records
WITH loaded AS (
    FROM screened_records WHERE batch = 'first' AND reason IS NULL
), waiting AS (
    -- The first load's quarantine, and the later export's valid records with a new key.
    FROM screened_records r
    WHERE if(batch = 'first', reason IS NOT NULL, is_valid AND NOT EXISTS (
        FROM loaded l
        WHERE l.table_name = r.table_name AND l.record_id = r.record_id AND l.key_date IS NOT DISTINCT FROM r.key_date
    ))
), new_dimensions AS (
    SELECT table_name, record_id
    FROM waiting
    WHERE batch = 'later' AND table_name IN ('warehouses', 'products', 'customers')
    UNION ALL
    SELECT 'carriers', min(record_id)
    FROM waiting
    WHERE batch = 'later' AND table_name = 'carriers'
        AND carrier_name NOT IN (SELECT carrier_name FROM loaded WHERE table_name = 'carriers')
    GROUP BY carrier_name
), parents AS (
    SELECT table_name, record_id FROM loaded UNION ALL FROM new_dimensions
), referring AS (
    SELECT *, CASE
        WHEN NOT is_valid OR table_name NOT IN ('orders', 'order_items', 'shipments') THEN coalesce(reason, 'dimension')
        WHEN table_name = 'orders' AND customer_id NOT IN (SELECT record_id FROM parents WHERE table_name = 'customers')
            THEN 'no_customer'
        WHEN table_name = 'orders'
            AND warehouse_id NOT IN (SELECT record_id FROM parents WHERE table_name = 'warehouses') THEN 'no_warehouse'
        WHEN table_name = 'order_items'
            AND product_id NOT IN (SELECT record_id FROM parents WHERE table_name = 'products') THEN 'no_product'
        WHEN table_name = 'shipments'
            AND carrier_id NOT IN (SELECT record_id FROM parents WHERE table_name = 'carriers') THEN 'no_carrier'
    END AS lack
    FROM waiting
), new_orders AS (
    SELECT record_id AS order_id, key_date AS order_date
    FROM referring
    WHERE table_name = 'orders' AND lack IS NULL
    QUALIFY batch = max(batch) OVER (PARTITION BY record_id)
), headers AS (
    SELECT order_id, order_date, true AS has_order FROM loaded WHERE table_name = 'orders'
    UNION ALL
    SELECT *, true FROM new_orders
), judged AS (
    SELECT *, if(table_name = 'order_items' AND is_valid AND has_order IS NULL, 'no_order', lack) AS obstacle
    FROM referring LEFT JOIN headers USING (order_id, order_date)
), appended AS (
    SELECT table_name, record_id, true AS is_replaced FROM judged WHERE batch = 'later' AND obstacle IS NULL
    UNION ALL
    SELECT *, true FROM new_dimensions
)
SELECT table_name, record_id, line_no, reason AS first_reason,
       CASE WHEN is_replaced THEN 'superseded' WHEN obstacle IS NULL THEN 'released' ELSE 'held' END AS outcome,
       if(outcome = 'held', obstacle, NULL) AS held_reason
FROM judged LEFT JOIN appended USING (table_name, record_id)
WHERE batch = 'first'
