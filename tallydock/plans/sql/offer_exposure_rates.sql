-- uses: join_offer_views, purchases
WITH exposed AS (
    SELECT DISTINCT customer_id, time_hours
    FROM join_offer_views JOIN range(720) AS hours (time_hours) ON time_hours BETWEEN window_start AND window_end
), bought AS (
    SELECT p.customer_id, count(e.time_hours) AS inside, count(*) - inside AS outside
    FROM purchases p LEFT JOIN exposed e USING (customer_id, time_hours)
    WHERE p.time_hours BETWEEN 0 AND 719
    GROUP BY 1
)
SELECT customer_id, coalesce(hours, 0)::INT AS exposed_hours, 720 - exposed_hours AS other_hours,
       coalesce(inside, 0) AS exposed_transactions, coalesce(outside, 0) AS other_transactions
FROM (SELECT DISTINCT customer_id FROM loyalty_customers)
LEFT JOIN (SELECT customer_id, count(*) AS hours FROM exposed GROUP BY 1) USING (customer_id)
LEFT JOIN bought USING (customer_id)
