-- The export and the one that follows it, each as a batch.
SELECT 'first' AS batch, * FROM order_export
UNION ALL BY NAME
SELECT 'later' AS batch, * FROM later_export
