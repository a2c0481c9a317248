SELECT row_number() OVER (ORDER BY order_date, order_id) AS order_key, order_date, order_id FROM stored_orders
