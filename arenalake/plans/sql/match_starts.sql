-- The starts of matches with their settings.
-- uses: typed_events
SELECT match_id, event_time AS match_start_time, map_name, mode, team_size
FROM typed_events
WHERE event_type = 'LogMatchStart'
