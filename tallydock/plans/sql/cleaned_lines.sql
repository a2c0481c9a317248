-- The rows of batch_lines, which the using file supplies, stripped, title-cased and filled.
WITH stripped AS (
    SELECT COLUMNS('batch|line_no|_id$|_date$|quantity|unit_price|line_total|shipping_cost'),
           trim(COLUMNS('_status$|_name$|_city$|_region$|_country$|email|category|service_level'), WHITE_SPACE)
    FROM batch_lines
)
SELECT * REPLACE (
    CASE WHEN customer_city = '' THEN '' ELSE array_to_string(list_transform(
        regexp_extract_all(customer_city, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') END AS customer_city,
    coalesce(email, 'Not Given') AS email
)
FROM stripped
