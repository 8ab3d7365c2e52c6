-- Weapon finds and the kills that follow them.
-- uses: typed_events kill_events
WITH finds AS (
    SELECT match_id, account_id, item_id, min(happened) AS found
    FROM typed_events
    WHERE event_type = 'LogItemPickup' AND category = 'Weapon' AND happened IS NOT NULL
        AND match_id IS NOT NULL AND account_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT
        f.item_id AS weapon,
        (
            SELECT epoch_us(min(k.happened))
            FROM kill_events k
            WHERE k.match_id = f.match_id AND k.attacker_account_id = f.account_id
                AND k.weapon = f.item_id AND k.happened >= found
        ) - epoch_us(found) AS wait
    FROM finds f
)
SELECT
    weapon,
    count(*) AS find_count,
    count(wait) AS converted_count,
    count(wait) / count(*) AS conversion_rate,
    avg(wait) / 1e6 AS mean_wait_seconds
FROM waits
GROUP BY weapon
