-- uses: files_as_batches AS batch_lines, no_records AS held_records, screened_records
WITH files AS (
    SELECT file_name,
           (SELECT count(reason) FROM parsed_lines p WHERE p.file_name = f.file_name) AS rejected_lines,
           (SELECT count(reason) FROM screened_records WHERE batch = f.file_name) AS bad_records,
           (SELECT count(*) FROM screened_records WHERE batch = f.file_name) AS records
    FROM (SELECT DISTINCT file_name FROM export_lines) f
)
SELECT file_name, rejected_lines, bad_records, rejected_lines + bad_records = 0 AS accepted,
       if(accepted, records, 0) AS rows_written
FROM files
