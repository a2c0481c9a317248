-- uses: strip_text
SELECT shipment_id, line_no AS last_line_no,
       first_value(delivery_status) OVER (PARTITION BY shipment_id ORDER BY line_no) AS first_status,
       delivery_status, carrier_id, expected_delivery_date, actual_delivery_date,
       actual_delivery_date > expected_delivery_date AS is_late
FROM strip_text
WHERE shipment_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY shipment_id)
