-- The match table with total kills.
-- uses: silver_matches kill_events
SELECT
    * EXCLUDE (match_start_time, match_end_time),
    (SELECT count(*) FROM kill_events k WHERE k.match_id = m.match_id) AS total_kills
FROM silver_matches m
