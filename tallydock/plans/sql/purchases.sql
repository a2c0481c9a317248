-- uses: distinct_events
SELECT event_id, customer_id, time_hours FROM distinct_events WHERE event_type = 'transaction'
