-- uses: sales
SELECT (3 - bit_count(grouping(order_year, warehouse_region, category)))::INT AS detail_level,
       order_year, warehouse_region, category, sum(line_total)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units, count(DISTINCT (order_id, order_date)) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM sales
GROUP BY ROLLUP (order_year, warehouse_region, category)
HAVING count(*) > 0
