-- uses: event_time_features
SELECT event_id, time_hours, interval_seconds FROM event_time_features
