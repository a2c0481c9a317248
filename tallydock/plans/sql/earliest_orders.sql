-- Of the stored rows with one order id, the earliest.
FROM stored_orders QUALIFY order_date = min(order_date) OVER (PARTITION BY order_id)
