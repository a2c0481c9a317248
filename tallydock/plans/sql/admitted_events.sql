-- uses: stream_event_intake
-- The distinct events whose parents exist.
SELECT * EXCLUDE (day, hour_of_day, outcome) FROM stream_event_intake WHERE outcome = 'accepted'
