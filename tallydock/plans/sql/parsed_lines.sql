-- uses: export_columns
-- Every CSV data line with its typed values, and the reason if it is rejected.
WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           ) END AS fields
    FROM export_lines
), data_lines AS (
    SELECT d.*, h.fields AS header, coalesce(len(d.fields) <> len(h.fields), true) AS is_malformed
    FROM split d JOIN split h ON h.file_name = d.file_name AND h.is_header
    WHERE NOT d.is_header AND d.line_text <> ''
), cells AS (
    SELECT line_no, name, CASE
        WHEN name = 'customer_country' AND NOT list_contains(header, name) THEN 'Ghana'
        WHEN fields[list_position(header, name)] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN fields[list_position(header, name)]
    END AS raw
    FROM data_lines, export_columns AS wanted (name)
), converted AS (
    SELECT *, CASE
        WHEN suffix(name, '_id') OR name = 'quantity' THEN
            if(regexp_full_match(raw, ' *[+-]?\d+(\.0+)? *'), try_cast(split_part(raw, '.', 1) AS BIGINT)::TEXT, NULL)
        WHEN name IN ('unit_price', 'line_total', 'shipping_cost') THEN
            if(regexp_full_match(raw, ' *[+-]?\d+(\.\d+)? *'), try_cast(raw AS DECIMAL(18, 2))::TEXT, NULL)
        WHEN suffix(name, '_date') THEN
            if(regexp_full_match(raw, ' *\d{4}-\d\d-\d\d *') AND trim(raw) >= '0001', try_cast(raw AS DATE)::TEXT, NULL)
        ELSE raw
    END AS value
    FROM cells
), records AS (
    SELECT line_no, map_from_entries(list((name, value))) AS v,
           string_agg(name, ',' ORDER BY name) FILTER (raw IS NOT NULL AND value IS NULL) AS failed
    FROM converted
    GROUP BY line_no
)
SELECT file_name, line_no, line_text,
       CASE WHEN is_malformed THEN 'malformed' WHEN failed IS NOT NULL THEN 'bad_value' END AS reason,
       if(is_malformed, NULL, failed) AS bad_columns,
       v['order_item_id']::BIGINT AS order_item_id, v['order_id']::BIGINT AS order_id,
       v['order_date']::DATE AS order_date, v['order_status'] AS order_status,
       v['customer_id']::BIGINT AS customer_id, v['customer_name'] AS customer_name, v['email'] AS email,
       v['customer_city'] AS customer_city, v['customer_region'] AS customer_region,
       v['customer_country'] AS customer_country,
       v['warehouse_id']::BIGINT AS warehouse_id, v['warehouse_name'] AS warehouse_name,
       v['warehouse_city'] AS warehouse_city, v['warehouse_region'] AS warehouse_region,
       v['product_id']::BIGINT AS product_id, v['product_name'] AS product_name, v['category'] AS category,
       v['unit_price']::DECIMAL(18, 2) AS unit_price, v['quantity']::BIGINT AS quantity,
       v['line_total']::DECIMAL(18, 2) AS line_total,
       v['shipment_id']::BIGINT AS shipment_id, v['carrier_id']::BIGINT AS carrier_id,
       v['carrier_name'] AS carrier_name, v['service_level'] AS service_level, v['ship_date']::DATE AS ship_date,
       v['expected_delivery_date']::DATE AS expected_delivery_date,
       v['actual_delivery_date']::DATE AS actual_delivery_date, v['delivery_status'] AS delivery_status,
       v['shipping_cost']::DECIMAL(18, 2) AS shipping_cost
FROM data_lines JOIN records USING (line_no)
