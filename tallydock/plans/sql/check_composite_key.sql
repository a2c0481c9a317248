-- uses: export_as_batch AS batch_lines, checked_records, stored_records
SELECT i.table_name, i.record_id, i.key_date,
       CASE
           WHEN i.record_id IS NULL OR i.key_date IS NULL THEN 'null_key'
           WHEN bool_or(s.key_date = i.key_date) THEN 'duplicate_key'
           WHEN count(s.record_id) > 0 THEN 'other_date'
       END AS finding,
       count(s.record_id) AS stored_rows
FROM checked_records i LEFT JOIN stored_records s ON s.table_name = i.table_name AND s.record_id = i.record_id
WHERE i.table_name IN ('orders', 'shipments')
GROUP BY 1, 2, 3
HAVING finding IS NOT NULL
