WITH calendar AS (
    SELECT carrier_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT carrier_id FROM stored_shipments)
), counted AS (
    FROM stored_shipments
    WHERE delivery_status <> 'Cancelled' AND (actual_delivery_date IS NULL OR actual_delivery_date >= ship_date)
)
SELECT carrier_id, report_date,
       count(*) FILTER (ship_date = report_date) AS shipped,
       count(*) FILTER (actual_delivery_date = report_date) AS arrived,
       count(*) FILTER (ship_date <= report_date AND coalesce(actual_delivery_date > report_date, true)) AS in_transit
FROM calendar LEFT JOIN counted USING (carrier_id)
GROUP BY carrier_id, report_date
