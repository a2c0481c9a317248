WITH orders AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stored_orders
    WHERE order_status <> 'Cancelled'
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2) AS retention_pct
FROM orders
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, 3
