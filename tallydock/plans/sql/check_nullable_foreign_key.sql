-- uses: check_event_references
SELECT missing_id AS offer_id, count(*) AS event_count
FROM check_event_references
WHERE constraint_name = 'fk_events_offer'
GROUP BY 1
