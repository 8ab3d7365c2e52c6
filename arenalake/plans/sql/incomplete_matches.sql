-- Matches without an end, and the extent of their logs.
-- uses: silver_matches typed_events
SELECT
    match_id, match_start_time, map_name, mode,
    (SELECT count(*) FROM typed_events e WHERE e.match_id = m.match_id) AS event_count,
    (SELECT max(happened) FROM typed_events e WHERE e.match_id = m.match_id) AS last_event_time
FROM silver_matches m
WHERE NOT is_complete
