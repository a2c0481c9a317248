SELECT 'customer' AS lookup_name, event_id AS record_id
FROM campaign_events
WHERE customer_id = (SELECT min(customer_id) FROM campaign_events)
UNION
SELECT 'offer', event_id FROM campaign_events WHERE offer_id = (SELECT min(offer_id) FROM campaign_events)
UNION
SELECT 'event_type', event_id FROM campaign_events WHERE event_type = 'offer completed'
UNION
SELECT 'time', event_id FROM campaign_events WHERE time_hours BETWEEN 0 AND 48
UNION
SELECT 'offer_and_type', event_id
FROM campaign_events
WHERE offer_id = (SELECT min(offer_id) FROM campaign_events) AND event_type = 'offer viewed'
UNION
SELECT 'income', customer_id FROM loyalty_customers WHERE income BETWEEN 60000 AND 79999
UNION
SELECT 'age', customer_id FROM loyalty_customers WHERE age BETWEEN 25 AND 34
