-- uses: distinct_events, shipment_upsert
WITH staged_events AS (
    SELECT 'before' AS stage, * FROM distinct_events WHERE time_hours < 360
    UNION ALL
    SELECT 'after', * FROM distinct_events
), staged_shipments AS (
    SELECT 'before' AS stage, * FROM stored_shipments
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM shipment_upsert
), funnels AS (
    SELECT stage, offer_id, count(*) FILTER (event_type = 'offer received') AS received,
           count(*) FILTER (event_type = 'offer completed') AS completed
    FROM (SELECT unnest(['before', 'after']) AS stage, offer_id FROM offers)
    LEFT JOIN staged_events USING (stage, offer_id)
    GROUP BY ALL
), counts (stage, view_name, record_id, ship_year, base_count, hit_count, factor) AS (
    SELECT stage, unnest(['vw_offer_summary', 'vw_top_offers']), offer_id, NULL, received, completed, 100 FROM funnels
    UNION ALL
    SELECT v.stage, 'vw_informational_offer_influence', v.offer_id, NULL, count(DISTINCT v.event_id),
           count(DISTINCT p.event_id), 1
    FROM staged_events v
    JOIN offers o ON o.offer_id = v.offer_id AND o.offer_type = 'informational' AND v.event_type = 'offer viewed'
    LEFT JOIN (FROM staged_events WHERE event_type = 'transaction') p
        ON p.stage = v.stage AND p.customer_id = v.customer_id
        AND p.time_hours BETWEEN v.time_hours AND v.time_hours::BIGINT + o.duration
    GROUP BY v.stage, v.offer_id
    UNION ALL
    SELECT stage, 'vw_delivery_performance', carrier_id, year(ship_date)::INT, count(actual_delivery_date),
           count(*) FILTER (actual_delivery_date <= expected_delivery_date), 100
    FROM staged_shipments
    GROUP BY ALL
)
SELECT * EXCLUDE (factor),
       ((200 * factor * hit_count + base_count) // nullif(2 * base_count, 0) * 0.01)::DECIMAL(18, 2) AS rate
FROM counts
