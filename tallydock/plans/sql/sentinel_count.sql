-- uses: sentinel_to_null
SELECT (SELECT count(DISTINCT customer_id) FROM loyalty_customers WHERE age = 118) AS age_118_before,
       (SELECT count(*) FROM sentinel_to_null WHERE age = 118) AS age_118_after
