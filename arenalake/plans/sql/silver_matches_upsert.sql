-- The match table over old and new events together.
-- uses: merged_events
SELECT
    s.match_id, s.event_time AS match_start_time, s.map_name, s.mode, s.team_size,
    e.event_time AS match_end_time, e.duration_seconds, e.survivor_count,
    e.event_time IS NOT NULL AS is_complete,
    CASE WHEN s.is_new THEN 'inserted' WHEN e.is_new THEN 'updated' ELSE 'unchanged' END AS change_type
FROM merged_events s
LEFT JOIN merged_events e ON e.match_id = s.match_id AND e.event_type = 'LogMatchEnd'
WHERE s.event_type = 'LogMatchStart'
