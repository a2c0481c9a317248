-- uses: distinct_events
SELECT *, try_cast(time_hours // 24 AS SMALLINT) AS day, (time_hours % 24)::SMALLINT AS hour_of_day,
       time_hours::BIGINT * 3600 AS interval_seconds
FROM distinct_events
