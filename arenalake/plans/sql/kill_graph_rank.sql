-- Twenty iterations of PageRank from victims to their killers.
-- uses: silver_kills
WITH RECURSIVE duels AS (
    SELECT attacker_account_id AS winner, victim_account_id AS loser
    FROM silver_kills
    WHERE attacker_account_id <> victim_account_id
), ranks AS (
    SELECT
        account_id,
        count(*) FILTER (won) AS win_count,
        count(*) FILTER (NOT won) AS loss_count,
        1 / count(*) OVER () AS score,
        0 AS step
    FROM (SELECT winner AS account_id, true AS won FROM duels UNION ALL SELECT loser, false FROM duels)
    GROUP BY account_id
    UNION ALL
    SELECT
        account_id,
        win_count,
        loss_count,
        (0.15 + 0.85 * sum(if(loss_count = 0, score, 0)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0),
        step + 1
    FROM ranks
    LEFT JOIN (
        SELECT winner, sum(score / loss_count) AS received
        FROM duels
        JOIN ranks ON account_id = loser
        GROUP BY winner
    ) ON account_id = winner
    WHERE step < 20
)
SELECT * EXCLUDE (step) FROM ranks WHERE step = 20
