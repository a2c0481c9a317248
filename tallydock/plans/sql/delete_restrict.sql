WITH customers AS (
    SELECT DISTINCT *, customer_id IN (SELECT customer_id FROM campaign_events) AS in_use FROM loyalty_customers
), catalogue AS (
    SELECT *, offer_id IN (SELECT offer_id FROM campaign_events) AS in_use FROM offers
), requests (request_name, matched_rows, blocked_rows, all_rows) AS (
    SELECT 'unknown_age', count(*) FILTER (age = 118), count(*) FILTER (age = 118 AND in_use), count(*) FROM customers
    UNION ALL
    SELECT 'informational', count(*) FILTER (offer_type = 'informational'),
           count(*) FILTER (offer_type = 'informational' AND in_use), count(*)
    FROM catalogue
    UNION ALL
    SELECT 'too_hard', count(*) FILTER (difficulty >= 50), count(*) FILTER (difficulty >= 50 AND in_use), count(*)
    FROM catalogue
)
SELECT request_name, matched_rows, blocked_rows, if(blocked_rows = 0, matched_rows, 0) AS deleted_rows,
       all_rows - deleted_rows AS remaining_rows
FROM requests
