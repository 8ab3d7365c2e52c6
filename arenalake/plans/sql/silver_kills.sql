-- The fact table of kills.
-- uses: kill_events
SELECT
    event_id, match_id, event_time, attacker_account_id, attacker_nickname,
    victim_account_id, victim_nickname, weapon, distance
FROM kill_events
