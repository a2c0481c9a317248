WITH days AS (
    SELECT product_id, order_date, arg_min(unit_price, line_no) AS unit_price
    FROM order_export
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
), ended AS (
    SELECT d.*, min(later.order_date) AS valid_to
    FROM days d
    LEFT JOIN days later
        ON later.product_id = d.product_id AND later.order_date > d.order_date AND later.unit_price <> d.unit_price
    GROUP BY ALL
)
SELECT product_id, min(order_date) AS valid_from, valid_to, unit_price, count(*) AS priced_days FROM ended GROUP BY ALL
