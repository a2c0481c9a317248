-- uses: join_offer_events
-- Every view of a known offer, with the first and last hour for which it counts.
SELECT event_id AS view_event_id, offer_id, offer_type, customer_id,
       time_hours AS window_start, time_hours::BIGINT + duration AS window_end
FROM join_offer_events
WHERE event_type = 'offer viewed'
