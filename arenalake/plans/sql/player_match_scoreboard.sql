-- Totals and placement of each account in each match.
-- uses: appearances
SELECT
    match_id,
    account_id,
    count(*) FILTER (event_type = 'LogPlayerKillV2' AND role = 'attacker') AS kill_count,
    count(*) FILTER (event_type = 'LogPlayerKillV2' AND role = 'victim') AS death_count,
    count(*) FILTER (role = 'picker') AS pickup_count,
    coalesce(sum(damage) FILTER (event_type = 'LogPlayerTakeDamage' AND role = 'attacker'), 0)
        AS damage_dealt,
    coalesce(sum(damage) FILTER (event_type = 'LogPlayerTakeDamage' AND role = 'victim'), 0)
        AS damage_taken,
    min(happened) FILTER (event_type = 'LogPlayerKillV2' AND role = 'victim') AS death_time,
    rank() OVER (PARTITION BY match_id ORDER BY death_time DESC NULLS FIRST)::INT AS placement
FROM appearances
WHERE stage = 'bronze' AND is_first_of_id AND match_id IS NOT NULL
GROUP BY match_id, account_id
