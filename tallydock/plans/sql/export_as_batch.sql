-- uses: drop_duplicate_rows
-- The distinct export rows as a single batch.
SELECT '' AS batch, * FROM drop_duplicate_rows
