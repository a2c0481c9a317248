-- uses: join_offer_events
SELECT offer_id, offer_type,
       count(customer_id) FILTER ('offer received' IN types) AS customers_received,
       count(customer_id) FILTER ('offer viewed' IN types) AS customers_viewed,
       count(customer_id) FILTER ('offer completed' IN types) AS customers_completed,
       count(customer_id) FILTER (list_has_all(types, ['offer received', 'offer viewed', 'offer completed']))
           AS customers_all_three
FROM (SELECT offer_id, offer_type, customer_id, list(event_type) AS types FROM join_offer_events GROUP BY ALL)
GROUP BY ALL
