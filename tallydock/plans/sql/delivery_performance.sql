SELECT year(ship_date)::INT AS ship_year, carrier_id, carrier_name, count(*) AS shipment_count,
       count(actual_delivery_date) AS delivered,
       count(*) FILTER (actual_delivery_date <= expected_delivery_date) AS on_time,
       ((20000 * on_time + delivered) // nullif(2 * delivered, 0) * 0.01)::DECIMAL(18, 2) AS on_time_pct,
       ((200 * sum(days) + sign(sum(days)) * delivered)::BIGINT // nullif(2 * delivered, 0) * 0.01)::DECIMAL(18, 2)
           AS mean_transit_days,
       sum(shipping_cost)::DECIMAL(28, 2) AS total_cost
FROM (SELECT *, actual_delivery_date - ship_date AS days FROM stored_shipments)
LEFT JOIN stored_carriers USING (carrier_id)
GROUP BY 1, 2, 3
