-- uses: shipment_upsert
SELECT date_trunc('month', ship_date)::DATE AS ship_month, carrier_id, count(*) AS shipment_count,
       count(actual_delivery_date) AS delivered,
       count(*) FILTER (actual_delivery_date <= expected_delivery_date) AS on_time,
       sum(shipping_cost)::DECIMAL(28, 2) AS total_cost
FROM shipment_upsert
GROUP BY ALL
