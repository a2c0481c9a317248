SELECT *, if(year(order_date) BETWEEN 2024 AND 2026, 'y' || year(order_date), 'default') AS partition_name
FROM stored_orders
