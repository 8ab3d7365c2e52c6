-- The three fact tables in shared columns.
-- uses: silver_kills silver_damages silver_pickups
SELECT
    'kills' AS fact_table, event_id, match_id, event_time,
    attacker_account_id AS actor_account_id, victim_account_id, weapon AS label, distance AS amount
FROM silver_kills
UNION ALL
SELECT
    'damages', event_id, match_id, event_time,
    attacker_account_id, victim_account_id, damage_type, damage
FROM silver_damages
UNION ALL
SELECT 'pickups', event_id, match_id, event_time, account_id, NULL, item_id, NULL
FROM silver_pickups
