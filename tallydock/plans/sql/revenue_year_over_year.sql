-- uses: sales
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(line_total)::DECIMAL(28, 2) AS revenue,
           (revenue * 100)::HUGEINT AS cents
    FROM sales
    GROUP BY 1, 2
)
SELECT m.category, m.order_month, m.revenue,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month)::DECIMAL(28, 2)
           AS revenue_ytd,
       p.revenue AS prior_revenue,
       CASE WHEN p.cents > 0 THEN
           (20000 * (m.cents - p.cents) + sign(m.cents - p.cents) * p.cents) // (2 * p.cents) * 0.01
       END::DECIMAL(28, 2) AS growth_pct
FROM months m
LEFT JOIN months p ON p.category IS NOT DISTINCT FROM m.category AND p.order_month + INTERVAL 1 YEAR = m.order_month
