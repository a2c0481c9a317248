-- uses: checked_records
-- Why each record is refused, if it is, by a warehouse that holds held_records, which the using file supplies.
WITH dimensions AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN table_name = 'carriers' AND record_id <> coalesce(
            (SELECT h.record_id FROM held_records h WHERE h.table_name = 'carriers' AND h.content[1] = r.carrier_name),
            min(record_id) FILTER (is_valid) OVER (PARTITION BY batch, table_name, carrier_name)
        ) THEN 'duplicate_name'
    END AS reason
    FROM checked_records r
    WHERE table_name IN ('warehouses', 'carriers', 'products', 'customers')
), held AS (
    SELECT batch, table_name, record_id, key_date FROM held_records, (SELECT DISTINCT batch FROM checked_records)
), parents AS (
    SELECT batch, table_name, record_id FROM dimensions WHERE reason IS NULL
    UNION SELECT batch, table_name, record_id FROM held
), orders AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN customer_id NOT IN (SELECT record_id FROM parents WHERE batch = r.batch AND table_name = 'customers')
            THEN 'no_customer'
        WHEN warehouse_id NOT IN (SELECT record_id FROM parents WHERE batch = r.batch AND table_name = 'warehouses')
            THEN 'no_warehouse'
    END AS reason
    FROM checked_records r
    WHERE table_name = 'orders'
), headers AS (
    SELECT batch, record_id, key_date FROM orders WHERE reason IS NULL
    UNION SELECT batch, record_id, key_date FROM held WHERE table_name = 'orders'
)
SELECT * FROM dimensions
UNION ALL
SELECT * FROM orders
UNION ALL
SELECT *, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN NOT EXISTS (FROM headers h WHERE h.batch = r.batch AND h.record_id = r.order_id AND h.key_date = r.order_date)
        THEN 'no_order'
    WHEN product_id NOT IN (SELECT record_id FROM parents WHERE batch = r.batch AND table_name = 'products')
        THEN 'no_product'
END
FROM checked_records r
WHERE table_name = 'order_items'
UNION ALL
SELECT *, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN carrier_id NOT IN (SELECT record_id FROM parents WHERE batch = r.batch AND table_name = 'carriers')
        THEN 'no_carrier'
END
FROM checked_records r
WHERE table_name = 'shipments'
