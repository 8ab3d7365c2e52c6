-- Each player's weapons by kills.
-- uses: silver_kills
SELECT
    attacker_account_id AS account_id,
    weapon,
    count(*) AS weapon_kill_count,
    count(*) / sum(count(*)) OVER (PARTITION BY attacker_account_id) AS kill_share,
    row_number() OVER (
        PARTITION BY attacker_account_id ORDER BY count(*) DESC, weapon NULLS LAST
    )::INT AS weapon_rank
FROM silver_kills
WHERE attacker_account_id IS NOT NULL
GROUP BY attacker_account_id, weapon
