-- Player totals over three sets of kills: those of Bronze, of the day files, and of Bronze merged
-- with the backlog.
-- uses: deliveries merged_events
WITH kills AS (
    SELECT *
    FROM (
        SELECT stage AS source, * FROM deliveries WHERE stage <> 'topic' AND is_first_of_id
        UNION ALL BY NAME
        SELECT 'merged' AS source, * FROM merged_events
    )
    WHERE event_type = 'LogPlayerKillV2'
), per_weapon AS (
    SELECT source, attacker_account_id AS account_id, weapon, count(*) AS n FROM kills GROUP BY ALL
), killers AS (
    SELECT
        source,
        account_id,
        sum(n)::BIGINT AS kills,
        first(weapon ORDER BY n DESC, weapon NULLS LAST) AS favorite_weapon
    FROM per_weapon
    GROUP BY ALL
), victims AS (
    SELECT source, victim_account_id AS account_id, count(*) AS deaths FROM kills GROUP BY ALL
)
SELECT
    source,
    account_id,
    coalesce(kills, 0) AS kill_count,
    coalesce(deaths, 0) AS death_count,
    kill_count / coalesce(deaths, 1) AS kd_ratio,
    favorite_weapon
FROM killers
FULL JOIN victims USING (source, account_id)
WHERE account_id IS NOT NULL
