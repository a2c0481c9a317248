-- uses: export_as_batch AS batch_lines, no_records AS held_records, screened_records
SELECT table_name, record_id, partition_name FROM screened_records WHERE reason IS NULL
