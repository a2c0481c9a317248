WITH items AS (
    FROM order_export
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY line_no) = 1
)
SELECT order_id, coalesce(e.items, 0) AS export_items, coalesce(s.items, 0) AS stored_items,
       coalesce(e.total, 0)::DECIMAL(28, 2) AS export_total, coalesce(s.total, 0)::DECIMAL(28, 2) AS stored_total,
       CASE
           WHEN s.items IS NULL THEN 'only_export'
           WHEN e.items IS NULL THEN 'only_stored'
           WHEN e.items = s.items AND export_total = stored_total THEN 'equal'
           ELSE 'different'
       END AS match_status
FROM (SELECT order_id, count(*) AS items, sum(line_total) AS total FROM items WHERE order_id IS NOT NULL GROUP BY 1) e
FULL JOIN (SELECT order_id, count(*) AS items, sum(line_total) AS total FROM stored_order_items GROUP BY 1) s
    USING (order_id)
