-- uses: customer_demographic_features
SELECT age_group, row_number() OVER (ORDER BY age_group NULLS LAST)::INT AS list_position, count(*) AS customer_count
FROM customer_demographic_features
GROUP BY 1
