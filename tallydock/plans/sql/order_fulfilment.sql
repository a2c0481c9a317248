-- uses: order_totals, earliest_orders
SELECT order_id, order_date, o.order_status, item_count, units, order_value,
       count(shipment_id) AS shipment_count, coalesce(sum(shipping_cost), 0)::DECIMAL(28, 2) AS freight_cost,
       if(bool_and(actual_delivery_date IS NOT NULL), max(actual_delivery_date) - order_date, NULL)::INT AS lead_days,
       if(lead_days IS NULL, NULL, bool_and(actual_delivery_date <= expected_delivery_date)) AS all_on_time
FROM order_totals o
LEFT JOIN (FROM stored_shipments JOIN earliest_orders USING (order_id)) USING (order_id, order_date)
GROUP BY 1, 2, 3, 4, 5, 6
