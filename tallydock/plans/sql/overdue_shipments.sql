-- uses: earliest_orders
SELECT shipment_id, ship_date, order_id, expected_delivery_date,
       (DATE '2026-06-30' - expected_delivery_date)::INT AS days_overdue, carrier_name, customer_id, email
FROM stored_shipments
LEFT JOIN stored_carriers USING (carrier_id)
LEFT JOIN earliest_orders USING (order_id)
LEFT JOIN stored_customers USING (customer_id)
WHERE delivery_status IN ('In Transit', 'Delayed') AND actual_delivery_date IS NULL AND days_overdue > 0
