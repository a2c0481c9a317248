-- uses: export_records
SELECT customer_id, customer_name, email, customer_city, customer_region, customer_country
FROM export_records
WHERE table_name = 'customers'
