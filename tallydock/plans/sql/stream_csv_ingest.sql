-- uses: parsed_lines
SELECT file_name, count(*) - count(reason) AS parsed_rows, count(reason) AS rejected_lines,
       count(DISTINCT order_id) FILTER (reason IS NULL) AS order_count,
       coalesce(sum(line_total) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS amount_total,
       max(order_date) FILTER (reason IS NULL) AS last_order_date
FROM parsed_lines
GROUP BY ALL
