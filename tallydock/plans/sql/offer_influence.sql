-- uses: view_transaction_pairs
SELECT offer_id, offer_type, duration AS offer_duration_hours, count(DISTINCT view_event_id) AS total_viewed,
       count(DISTINCT transaction_event_id) AS influenced_transactions,
       ((200 * influenced_transactions + total_viewed) // (2 * total_viewed) * 0.01)::DECIMAL(18, 2)
           AS transactions_per_view
FROM view_transaction_pairs JOIN offers USING (offer_id)
GROUP BY 1, 2, 3
