-- Activity cut at pauses of more than 30 minutes.
-- uses: appearances
WITH marked AS (
    SELECT
        *,
        happened > lag(happened) OVER (PARTITION BY account_id ORDER BY happened)
            + INTERVAL 30 MINUTE AS after_pause
    FROM appearances
    WHERE stage = 'topic' AND happened IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY happened) AS pauses
    FROM marked
)
SELECT
    account_id,
    min(happened) AS session_start,
    max(happened) AS session_end,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT match_id) AS match_count
FROM numbered
GROUP BY account_id, pauses
