-- uses: distinct_events
SELECT event_id, 'fk_events_customer' AS constraint_name, customer_id AS missing_id, event_type, time_hours
FROM distinct_events ANTI JOIN loyalty_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT event_id, 'fk_events_offer', offer_id, event_type, time_hours
FROM distinct_events ANTI JOIN offers USING (offer_id)
WHERE offer_id IS NOT NULL
