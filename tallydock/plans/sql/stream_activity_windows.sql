-- uses: distinct_events
SELECT window_start, window_start + 24 AS window_end, event_type, count(*) AS event_count
FROM (SELECT event_type, time_hours - unnest(range(24)) AS window_start FROM distinct_events)
WHERE window_start % 6 = 0
GROUP BY ALL
