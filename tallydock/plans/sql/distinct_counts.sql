SELECT event_type, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id,
       count(DISTINCT customer_id) AS distinct_customer_id
FROM campaign_events
GROUP BY ALL
