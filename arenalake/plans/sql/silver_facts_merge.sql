-- The facts of Bronze and of the backlog.
-- uses: merged_events
SELECT
    CASE event_type
        WHEN 'LogPlayerKillV2' THEN 'kills'
        WHEN 'LogPlayerTakeDamage' THEN 'damages'
        WHEN 'LogItemPickup' THEN 'pickups'
    END AS fact_table,
    event_id,
    match_id,
    event_time,
    if(event_type = 'LogItemPickup', account_id, attacker_account_id) AS actor_account_id,
    is_new
FROM merged_events
WHERE fact_table IS NOT NULL
