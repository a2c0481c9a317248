-- The contents of an empty warehouse, in the shape of stored_records.
SELECT '' AS table_name, 0::BIGINT AS record_id, NULL::DATE AS key_date, [''] AS content WHERE false
