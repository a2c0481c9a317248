-- uses: view_windows, purchases
SELECT p.*, view_event_id, offer_id, time_hours - window_start AS hours_after_view
FROM purchases p
LEFT JOIN view_windows v ON v.customer_id = p.customer_id AND time_hours BETWEEN window_start AND window_end
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY window_start DESC, view_event_id DESC) = 1
