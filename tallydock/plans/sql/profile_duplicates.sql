SELECT copies, count(*) AS distinct_rows, count(*) * (copies - 1) AS duplicate_rows
FROM (SELECT * EXCLUDE (line_no), count(*) AS copies FROM order_export GROUP BY ALL)
GROUP BY copies
