SELECT row_number() OVER (
           ORDER BY time_hours NULLS LAST, customer_id NULLS LAST, offer_id NULLS LAST, event_type NULLS LAST
       ) AS event_key,
       * EXCLUDE (event_id)
FROM campaign_events
