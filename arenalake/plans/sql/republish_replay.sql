-- Bronze and Silver after publishing the day files once and twice.
-- uses: deliveries
WITH sent AS (
    SELECT * FROM deliveries WHERE stage = 'files'
), survivors AS (
    SELECT * FROM sent WHERE is_first_of_id
), matches AS (
    SELECT e.event_time IS NULL AS is_lost
    FROM survivors s
    LEFT JOIN survivors e ON e.match_id = s.match_id AND e.event_type = 'LogMatchEnd'
    WHERE s.event_type = 'LogMatchStart'
)
SELECT
    run_number,
    run_number * (SELECT count(*) FROM sent) AS bronze_rows,
    (SELECT count(*) FROM survivors WHERE event_type = 'LogPlayerKillV2') AS kill_rows,
    (SELECT count(*) FROM survivors) AS total_events,
    run_number * (SELECT count(*) FROM sent) - (SELECT count(*) FROM survivors) AS duplicate_count,
    (SELECT count(*) FROM matches) AS total_matches,
    (SELECT count(*) FROM matches WHERE is_lost) AS incomplete_matches,
    (SELECT coalesce(avg(is_lost::INT), 0) FROM matches) AS loss_ratio
FROM (VALUES (1), (2)) runs (run_number)
