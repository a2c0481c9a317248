-- uses: customer_demographic_features
SELECT income_bucket, row_number() OVER (ORDER BY income_bucket NULLS LAST)::INT AS list_position,
       count(*) AS customer_count
FROM customer_demographic_features
GROUP BY 1
