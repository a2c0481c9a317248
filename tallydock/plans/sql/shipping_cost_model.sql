WITH weighed AS (
    SELECT shipment_id, ship_date, service_level, sum(quantity)::BIGINT AS units, shipping_cost
    FROM (FROM stored_shipments QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
    JOIN stored_order_items USING (order_id)
    GROUP BY ALL
)
SELECT *, avg(shipping_cost) OVER level + if(
    var_pop(units) OVER level > 0, regr_slope(shipping_cost, units) OVER level * (units - avg(units) OVER level), 0
) AS expected_cost
FROM weighed
WINDOW level AS (PARTITION BY service_level)
