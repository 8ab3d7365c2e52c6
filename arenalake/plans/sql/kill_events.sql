-- The kills among the typed events.
-- uses: typed_events
SELECT * FROM typed_events WHERE event_type = 'LogPlayerKillV2'
