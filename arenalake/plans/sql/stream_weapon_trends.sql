-- Kills per weapon in sliding hours.
-- uses: deliveries
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    weapon,
    count(*) AS kill_count,
    max(distance) AS max_distance
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, happened) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM deliveries
    WHERE stage = 'topic' AND is_first_copy AND event_type = 'LogPlayerKillV2' AND happened IS NOT NULL
)
GROUP BY ALL
