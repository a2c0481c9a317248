-- uses: join_offer_views, purchases
SELECT view_event_id, p.event_id AS transaction_event_id, offer_id, v.customer_id, window_start AS view_time,
       time_hours - window_start AS hours_after_view
FROM join_offer_views v
LEFT JOIN purchases p ON p.customer_id = v.customer_id AND time_hours BETWEEN window_start AND window_end
