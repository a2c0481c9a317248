WITH checked (table_name, constraint_name, constraint_type, failures) AS (
    SELECT 'loyalty_customers', 'pk_customers', 'primary_key', list(fails)
    FROM (SELECT count(customer_id) OVER (PARTITION BY customer_id) <> 1 AS fails FROM loyalty_customers)
    UNION ALL
    SELECT 'offers', 'pk_offers', 'primary_key', list(fails)
    FROM (SELECT count(offer_id) OVER (PARTITION BY offer_id) <> 1 AS fails FROM offers)
    UNION ALL
    SELECT 'campaign_events', 'pk_events', 'primary_key', list(fails)
    FROM (SELECT count(event_id) OVER (PARTITION BY event_id) <> 1 AS fails FROM campaign_events)
    UNION ALL
    SELECT 'campaign_events', 'fk_events_customer', 'foreign_key',
           list(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loyalty_customers))
    FROM campaign_events
    UNION ALL
    SELECT 'campaign_events', 'fk_events_offer', 'foreign_key',
           list(offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM offers))
    FROM campaign_events
    UNION ALL
    SELECT 'loyalty_customers', 'chk_customers_age', 'check', list((age < 18 OR age > 100) AND age <> 118)
    FROM loyalty_customers
)
SELECT table_name, constraint_name, constraint_type, constraint_type <> 'check' AS is_blocking,
       coalesce(len(failures), 0) AS checked_rows,
       coalesce(len(list_filter(failures, lambda fails: fails)), 0) AS violations
FROM checked
