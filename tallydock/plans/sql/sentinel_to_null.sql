SELECT DISTINCT customer_id, nullif(age, 118) AS age, income FROM loyalty_customers
