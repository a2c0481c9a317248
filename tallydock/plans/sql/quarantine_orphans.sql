-- uses: export_as_batch AS batch_lines, no_records AS held_records, screened_records
SELECT table_name, record_id, line_no, reason FROM screened_records WHERE reason IS NOT NULL
