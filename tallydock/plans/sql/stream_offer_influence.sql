-- uses: view_transaction_pairs
SELECT DISTINCT offer_id, transaction_event_id, customer_id, view_time + hours_after_view AS time_hours
FROM view_transaction_pairs
WHERE transaction_event_id IS NOT NULL
