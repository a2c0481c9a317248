-- uses: customer_demographic_features
SELECT customer_id, age, age_group FROM customer_demographic_features
