SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM (
    SELECT 'order_export' AS table_name, order_item_id AS key_value, count(*) AS copies, * EXCLUDE (line_no)
    FROM order_export GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'loyalty_customers' AS table_name, customer_id AS key_value, count(*) AS copies, *
    FROM loyalty_customers GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'offers' AS table_name, offer_id AS key_value, count(*) AS copies, * FROM offers GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'campaign_events' AS table_name, event_id AS key_value, count(*) AS copies, *
    FROM campaign_events GROUP BY ALL
)
GROUP BY ALL
HAVING row_count > 1 OR key_value IS NULL
