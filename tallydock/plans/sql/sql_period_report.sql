-- uses: sales
WITH periods (period_name, first_day, end_day) AS (
    VALUES ('two_years', DATE '2024-01-01', DATE '2026-01-01'), ('year_end', DATE '2025-11-15', DATE '2026-02-15'),
           ('one_day', DATE '2025-12-31', DATE '2026-01-01'), ('ahead', DATE '2026-12-01', DATE '2027-04-01')
), facts AS (
    SELECT order_date AS day, order_id FROM stored_orders
    UNION ALL BY NAME
    SELECT order_date AS day, line_total FROM sales
    UNION ALL BY NAME
    SELECT ship_date AS day, shipping_cost, actual_delivery_date <= expected_delivery_date AS is_on_time
    FROM stored_shipments
)
SELECT period_name, date_trunc('month', day)::DATE AS report_month, count(order_id) AS order_count,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS revenue, count(shipping_cost) AS shipment_count,
       count(is_on_time) AS delivered, count(*) FILTER (is_on_time) AS on_time,
       ((20000 * on_time + delivered) // nullif(2 * delivered, 0) * 0.01)::DECIMAL(18, 2) AS on_time_pct,
       coalesce(sum(shipping_cost), 0)::DECIMAL(28, 2) AS total_cost
FROM periods JOIN facts ON day >= first_day AND day < end_day
GROUP BY 1, 2
