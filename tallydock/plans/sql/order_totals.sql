-- Each stored order with the totals of its items.
SELECT o.*, count(order_item_id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS order_value
FROM stored_orders o LEFT JOIN stored_order_items USING (order_id, order_date)
GROUP BY ALL
