SELECT DISTINCT *, time_hours // 24 AS day, time_hours % 24 AS hour_of_day, CASE
    WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loyalty_customers)
        THEN 'unknown_customer'
    WHEN offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM offers) THEN 'unknown_offer'
    ELSE 'accepted'
END AS outcome
FROM campaign_events
