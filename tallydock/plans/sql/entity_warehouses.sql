-- uses: export_records
SELECT warehouse_id, warehouse_name, warehouse_city, warehouse_region
FROM export_records
WHERE table_name = 'warehouses'
