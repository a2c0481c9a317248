-- uses: customer_keys
WITH RECURSIVE links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM customer_keys a JOIN customer_keys b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM customer_keys a JOIN customer_keys b USING (name, city)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM customer_keys
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
