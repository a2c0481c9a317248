-- uses: customer_demographic_features
SELECT customer_id, income, income_bucket FROM customer_demographic_features
