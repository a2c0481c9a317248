-- uses: join_offer_events, customer_demographic_features
SELECT offer_type, income_bucket, age_group, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (event_type = 'offer received') AS total_received,
       count(*) FILTER (event_type = 'offer viewed') AS total_viewed,
       count(*) FILTER (event_type = 'offer completed') AS total_completed,
       ((20000 * total_completed + total_received) // nullif(2 * total_received, 0) * 0.01)::DECIMAL(18, 2)
           AS completion_rate_pct
FROM join_offer_events JOIN customer_demographic_features USING (customer_id)
WHERE event_type IN ('offer received', 'offer viewed', 'offer completed')
GROUP BY 1, 2, 3
