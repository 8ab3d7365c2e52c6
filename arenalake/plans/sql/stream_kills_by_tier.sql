-- Kills by the current tiers of both players.
-- uses: deliveries current_profile
SELECT
    a.current_tier AS attacker_tier,
    v.current_tier AS victim_tier,
    count(*) AS kill_count,
    avg(distance) AS mean_distance
FROM deliveries
LEFT JOIN current_profile a ON a.account_id = attacker_account_id
LEFT JOIN current_profile v ON v.account_id = victim_account_id
WHERE stage = 'topic' AND is_first_copy AND event_type = 'LogPlayerKillV2'
GROUP BY ALL
