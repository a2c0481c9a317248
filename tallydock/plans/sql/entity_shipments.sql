-- uses: export_records
SELECT shipment_id, order_id, carrier_id, service_level, ship_date, expected_delivery_date, actual_delivery_date,
       delivery_status, shipping_cost
FROM export_records
WHERE table_name = 'shipments'
