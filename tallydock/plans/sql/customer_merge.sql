-- uses: customer_duplicate_clusters
WITH totals AS (
    SELECT cluster_id, cluster_size - 1 AS removed_records, count(order_id) AS order_count,
           count(order_id) FILTER (customer_id <> cluster_id) AS moved_orders
    FROM customer_duplicate_clusters LEFT JOIN stored_orders USING (customer_id)
    GROUP BY cluster_id, cluster_size
)
SELECT customer_id, customer_name, email, customer_city, customer_region, customer_country,
       removed_records, order_count, moved_orders
FROM stored_customers JOIN totals ON customer_id = cluster_id
