-- uses: join_offer_events
SELECT r.event_id, r.customer_id, r.offer_id, r.time_hours AS received_at,
       min(e.time_hours) FILTER (e.event_type = 'offer viewed') AS viewed_at,
       min(e.time_hours) FILTER (e.event_type = 'offer completed') AS completed_at,
       CASE
           WHEN completed_at IS NULL THEN if(viewed_at IS NULL, 'ignored', 'viewed_only')
           ELSE if(viewed_at <= completed_at, 'completed_after_view', 'completed_unseen')
       END AS outcome
FROM join_offer_events r
LEFT JOIN distinct_events e
    ON e.customer_id = r.customer_id AND e.offer_id = r.offer_id
    AND e.time_hours::BIGINT - r.time_hours BETWEEN 0 AND r.duration
WHERE r.event_type = 'offer received' AND r.customer_id IS NOT NULL AND r.time_hours IS NOT NULL
    AND r.duration IS NOT NULL
GROUP BY 1, 2, 3, 4
