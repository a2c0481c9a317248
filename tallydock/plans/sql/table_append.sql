-- uses: export_as_batch AS batch_lines, unstored_records AS checked_records, stored_records AS held_records
-- uses: screened_records
SELECT table_name, record_id
FROM screened_records
WHERE reason IS NULL AND table_name IN ('warehouses', 'carriers', 'products', 'customers')
