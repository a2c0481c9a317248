-- uses: partition_by_year
WITH moved AS (
    SELECT table_name, key_date, partition_name AS old, if(year(key_date) = 2027, 'y2027', partition_name) AS new
    FROM partition_by_year
), partitions AS (
    SELECT table_name, unnest(['y2024', 'y2025', 'y2026', 'y2027', 'default']) AS partition_name
    FROM (VALUES ('orders'), ('shipments')) AS names (table_name)
)
SELECT table_name, partition_name,
       count(*) FILTER (old = partition_name) AS rows_before, count(*) FILTER (new = partition_name) AS rows_after,
       min(key_date) FILTER (new = partition_name) AS first_date,
       max(key_date) FILTER (new = partition_name) AS last_date
FROM partitions LEFT JOIN moved USING (table_name)
GROUP BY table_name, partition_name
