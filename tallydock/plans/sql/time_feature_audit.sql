-- uses: event_time_features
SELECT min(day) AS min_day, max(day) AS max_day, min(hour_of_day) AS min_hour, max(hour_of_day) AS max_hour,
       count(*) - count(interval_seconds) AS null_intervals
FROM event_time_features
