-- Runs of kills without a death.
-- uses: kill_events
WITH steps AS (
    SELECT attacker_account_id AS account_id, happened, 0 AS died
    FROM kill_events WHERE attacker_account_id IS DISTINCT FROM victim_account_id
    UNION ALL
    SELECT victim_account_id, happened, 1 FROM kill_events
), lives AS (
    SELECT
        *,
        sum(died) OVER (PARTITION BY account_id ORDER BY happened, died) AS life,
        sum(died) OVER (PARTITION BY account_id) AS last_life
    FROM steps
    WHERE account_id IS NOT NULL AND happened IS NOT NULL
), streaks AS (
    SELECT account_id, life, last_life, count(*) AS n, min(happened) AS began, max(happened) AS ended
    FROM lives
    WHERE died = 0
    GROUP BY ALL
)
SELECT
    account_id,
    count(*) AS streak_count,
    max(n) AS longest_streak,
    first(began ORDER BY n DESC, life) AS streak_start,
    first(ended ORDER BY n DESC, life) AS streak_end,
    coalesce(max(n) FILTER (life = last_life), 0) AS current_streak
FROM streaks
GROUP BY account_id
