-- uses: distinct_events
SELECT time_hours // 24 AS day, time_hours % 24 AS hour_of_day,
       count(*) FILTER (event_type = 'offer received') AS received,
       count(*) FILTER (event_type = 'offer viewed') AS viewed,
       count(*) FILTER (event_type = 'offer completed') AS completed,
       count(*) FILTER (event_type = 'transaction') AS transactions,
       count(*) - received - viewed - completed - transactions AS other_events,
       count(DISTINCT customer_id) AS active_customers
FROM distinct_events
GROUP BY 1, 2
