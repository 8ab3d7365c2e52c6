-- The match summary over old and new events together.
-- uses: silver_matches_upsert merged_events
SELECT
    * EXCLUDE (match_start_time, match_end_time, change_type),
    (
        SELECT count(*)
        FROM merged_events k
        WHERE k.event_type = 'LogPlayerKillV2' AND k.match_id = m.match_id
    ) AS total_kills
FROM silver_matches_upsert m
