-- Customer text as it is compared for duplicates.
SELECT customer_id,
       nullif(lower(trim(customer_name, WHITE_SPACE)), '') AS name,
       nullif(lower(trim(customer_city, WHITE_SPACE)), '') AS city,
       nullif(nullif(lower(trim(email, WHITE_SPACE)), ''), 'not given') AS email
FROM stored_customers
