-- uses: export_records
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY record_id NULLS LAST)::INT AS list_position,
       record_id, line_no
FROM export_records
QUALIFY list_position <= if(table_name = 'warehouses', 15, 5)
UNION ALL
SELECT 'order_export', row_number() OVER (ORDER BY line_no)::INT AS list_position, order_item_id, line_no
FROM order_export
QUALIFY list_position <= 5
