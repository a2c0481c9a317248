-- uses: order_totals
WITH days AS (
    SELECT warehouse_id, order_date, count(*) AS order_count,
           count(*) FILTER (order_status = 'Completed') AS completed,
           count(*) FILTER (order_status = 'Processing') AS processing,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled,
           coalesce(sum(units) FILTER (order_status <> 'Cancelled'), 0)::BIGINT AS units,
           coalesce(sum(order_value) FILTER (order_status <> 'Cancelled'), 0)::DECIMAL(28, 2) AS revenue
    FROM order_totals
    GROUP BY ALL
)
SELECT d.*, sum(w.revenue)::DECIMAL(28, 2) AS revenue_7d
FROM days d JOIN days w ON w.warehouse_id = d.warehouse_id AND d.order_date - w.order_date BETWEEN 0 AND 6
GROUP BY ALL
