-- uses: sales
SELECT order_year, warehouse_id,
       row_number() OVER (PARTITION BY order_year, warehouse_id ORDER BY sum(line_total) DESC, product_id)::INT
           AS product_rank,
       product_id, product_name, sum(line_total)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units
FROM sales
GROUP BY order_year, warehouse_id, product_id, product_name
QUALIFY product_rank <= 10
