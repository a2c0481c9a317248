-- uses: export_records
SELECT table_name, record_id, line_no FROM export_records WHERE record_id IS NOT NULL
