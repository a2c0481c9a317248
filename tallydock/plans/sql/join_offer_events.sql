-- uses: distinct_events
FROM offers LEFT JOIN distinct_events USING (offer_id)
