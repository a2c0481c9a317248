SELECT line_no, 'quantity' AS column_name, 'range' AS rule_name, quantity::TEXT AS bad_value
FROM order_export
WHERE quantity <= 0
UNION ALL
SELECT line_no, 'unit_price', 'range', unit_price::TEXT FROM order_export WHERE unit_price < 0
UNION ALL
SELECT line_no, 'shipping_cost', 'range', shipping_cost::TEXT FROM order_export WHERE shipping_cost < 0
