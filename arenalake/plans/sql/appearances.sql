-- A row for each known attacker, victim or picker of a delivery in any stage.
-- uses: deliveries
SELECT
    stage, is_first_of_id, event_id, event_type, match_id, event_time, happened, damage,
    role, account AS account_id
FROM (
    SELECT *, 'attacker' AS role, attacker_account_id AS account
    FROM deliveries WHERE event_type IN ('LogPlayerKillV2', 'LogPlayerTakeDamage')
    UNION ALL
    SELECT *, 'victim', victim_account_id
    FROM deliveries WHERE event_type IN ('LogPlayerKillV2', 'LogPlayerTakeDamage')
    UNION ALL
    SELECT *, 'picker', account_id FROM deliveries WHERE event_type = 'LogItemPickup'
)
WHERE account IS NOT NULL
