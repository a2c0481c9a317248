-- uses: distinct_events
SELECT customer_id,
       count(*) FILTER (event_type = 'offer received') AS total_received,
       count(*) FILTER (event_type = 'offer viewed') AS total_viewed,
       count(*) FILTER (event_type = 'offer completed') AS total_completed
FROM distinct_events
WHERE offer_id IS NOT NULL
GROUP BY 1
HAVING total_received + total_viewed + total_completed > 0
