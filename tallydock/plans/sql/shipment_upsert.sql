-- uses: export_as_batch AS batch_lines, checked_records
WITH updates AS (
    SELECT shipment_id, order_id, carrier_id, service_level, ship_date, expected_delivery_date, actual_delivery_date,
           delivery_status, shipping_cost::DECIMAL(10, 2) AS shipping_cost
    FROM checked_records
    WHERE table_name = 'shipments' AND is_valid
), merged AS (
    SELECT *, if(shipment_id IN (SELECT shipment_id FROM stored_shipments), 'replaced', 'inserted') AS change_kind
    FROM updates
    UNION ALL
    SELECT *, 'kept' FROM stored_shipments ANTI JOIN updates USING (shipment_id)
)
SELECT *, if(year(ship_date) BETWEEN 2024 AND 2026, 'y' || year(ship_date), 'default') AS partition_name FROM merged
