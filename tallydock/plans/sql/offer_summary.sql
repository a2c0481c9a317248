-- uses: join_offer_events
SELECT offer_id, offer_type, difficulty, reward, duration,
       count(*) FILTER (event_type = 'offer received') AS total_received,
       count(*) FILTER (event_type = 'offer viewed') AS total_viewed,
       count(*) FILTER (event_type = 'offer completed') AS total_completed,
       ((20000 * total_completed + total_received) // nullif(2 * total_received, 0) * 0.01)::DECIMAL(18, 2)
           AS completion_rate_pct
FROM join_offer_events
GROUP BY 1, 2, 3, 4, 5
