WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM stored_order_items
), twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS product_ids
    FROM contents a JOIN contents b ON b.order_id = a.order_id AND b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT a.order_id, list_append(a.product_ids, b.product_id) AS product_ids
    FROM twos a JOIN contents b ON b.order_id = a.order_id AND b.product_id > a.product_ids[2]
    QUALIFY count(*) OVER (PARTITION BY a.product_ids, b.product_id) >= 5
), fours AS (
    SELECT a.order_id, list_append(a.product_ids, b.product_id) AS product_ids
    FROM threes a JOIN contents b ON b.order_id = a.order_id AND b.product_id > a.product_ids[3]
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY product_ids
HAVING basket_count >= 5
