-- uses: partition_orders
SELECT request_name, order_id, order_date, customer_id, warehouse_id, order_status, partition_name
FROM partition_orders
JOIN (VALUES
    ('year_2025', DATE '2025-01-01', DATE '2026-01-01'), ('one_day', DATE '2025-12-31', DATE '2026-01-01'),
    ('new_year', DATE '2024-12-15', DATE '2025-01-15'), ('launch', DATE '2023-12-01', DATE '2024-02-01')
) AS requests (request_name, first_day, day_after) ON order_date >= first_day AND order_date < day_after
