-- uses: view_windows, purchases
SELECT view_event_id, offer_id, v.customer_id, count(event_id) AS transactions,
       min(time_hours - window_start) AS hours_to_first
FROM view_windows v
LEFT JOIN purchases p ON p.customer_id = v.customer_id AND time_hours BETWEEN window_start AND window_end
GROUP BY ALL
