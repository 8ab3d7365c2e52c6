-- Kills with the tiers held at their moment.
-- uses: kill_events player_profile_scd
SELECT
    * EXCLUDE (tiers),
    list_position(tiers, attacker_tier) - list_position(tiers, victim_tier) AS tier_gap
FROM (
    SELECT
        event_id, attacker_account_id, victim_account_id,
        (
            SELECT first(tier ORDER BY valid_from DESC)
            FROM player_profile_scd p
            WHERE p.account_id = attacker_account_id AND valid_from <= event_time
                AND happened IS NOT NULL
        ) AS attacker_tier,
        (
            SELECT first(tier ORDER BY valid_from DESC)
            FROM player_profile_scd p
            WHERE p.account_id = victim_account_id AND valid_from <= event_time
                AND happened IS NOT NULL
        ) AS victim_tier,
        ['Bronze', 'Silver', 'Gold', 'Platinum', 'Diamond', 'Master'] AS tiers
    FROM kill_events
)
