-- Every export row with its text stripped.
SELECT * REPLACE (
    trim(order_status, WHITE_SPACE) AS order_status,
    trim(customer_name, WHITE_SPACE) AS customer_name,
    trim(email, WHITE_SPACE) AS email,
    trim(customer_city, WHITE_SPACE) AS customer_city,
    trim(customer_region, WHITE_SPACE) AS customer_region,
    trim(customer_country, WHITE_SPACE) AS customer_country,
    trim(warehouse_name, WHITE_SPACE) AS warehouse_name,
    trim(warehouse_city, WHITE_SPACE) AS warehouse_city,
    trim(warehouse_region, WHITE_SPACE) AS warehouse_region,
    trim(product_name, WHITE_SPACE) AS product_name,
    trim(category, WHITE_SPACE) AS category,
    trim(carrier_name, WHITE_SPACE) AS carrier_name,
    trim(service_level, WHITE_SPACE) AS service_level,
    trim(delivery_status, WHITE_SPACE) AS delivery_status
)
FROM order_export
