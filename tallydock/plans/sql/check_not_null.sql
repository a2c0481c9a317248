-- uses: export_cells
SELECT line_no, column_name, 'not_null' AS rule_name
FROM export_cells
WHERE value IS NULL AND column_name NOT IN ('email', 'customer_region', 'actual_delivery_date')
