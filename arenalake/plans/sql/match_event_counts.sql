-- Each match's events by type.
-- uses: event_dedup
SELECT
    match_id,
    count(*) FILTER (event_type = 'LogMatchStart') AS start_count,
    count(*) FILTER (event_type = 'LogMatchEnd') AS end_count,
    count(*) FILTER (event_type = 'LogPlayerKillV2') AS kill_count,
    count(*) FILTER (event_type = 'LogPlayerTakeDamage') AS damage_count,
    count(*) FILTER (event_type = 'LogItemPickup') AS pickup_count,
    count(*) - start_count - end_count - kill_count - damage_count - pickup_count AS other_count,
    kill_count > 0 AS has_kill
FROM event_dedup
WHERE match_id IS NOT NULL
GROUP BY match_id
