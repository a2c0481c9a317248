-- uses: checked_records AS all_records, stored_records
-- The records that are invalid or whose key is not stored yet.
FROM all_records r
WHERE NOT is_valid OR NOT EXISTS (
    FROM stored_records s
    WHERE s.table_name = r.table_name AND s.record_id = r.record_id AND s.key_date IS NOT DISTINCT FROM r.key_date
)
