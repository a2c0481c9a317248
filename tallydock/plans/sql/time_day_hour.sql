-- uses: event_time_features
SELECT event_id, time_hours, day, hour_of_day FROM event_time_features
