-- The ends of matches with their outcome.
-- uses: typed_events
SELECT match_id, event_time AS match_end_time, duration_seconds, survivor_count
FROM typed_events
WHERE event_type = 'LogMatchEnd'
