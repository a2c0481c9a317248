-- uses: earliest_orders
SELECT warehouse_region, customer_region, service_level, count(*) AS shipment_count,
       count(*) FILTER (actual_delivery_date > expected_delivery_date) AS late_count,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS p50_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM (SELECT *, (actual_delivery_date - ship_date)::INT AS days FROM stored_shipments)
JOIN earliest_orders USING (order_id)
LEFT JOIN stored_warehouses USING (warehouse_id)
LEFT JOIN stored_customers USING (customer_id)
WHERE days >= 0
GROUP BY 1, 2, 3
