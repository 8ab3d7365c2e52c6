-- Pairs of players with three or more matches in common, by brute force.
-- uses: appearances silver_kills
WITH played AS (
    SELECT match_id, account_id, count(*) OVER (PARTITION BY account_id) AS matches
    FROM appearances
    WHERE stage = 'bronze' AND is_first_of_id AND match_id IS NOT NULL
    GROUP BY match_id, account_id
), pairs AS (
    SELECT
        a.account_id AS account_a,
        b.account_id AS account_b,
        count(*) AS shared_matches,
        count(*) / (max(a.matches) + max(b.matches) - count(*)) AS overlap
    FROM played a
    JOIN played b ON a.match_id = b.match_id AND a.account_id < b.account_id
    GROUP BY ALL
    HAVING count(*) >= 3
), kills AS (
    SELECT attacker_account_id AS killer, victim_account_id AS victim FROM silver_kills
)
SELECT
    *,
    (SELECT count(*) FROM kills WHERE killer = account_a AND victim = account_b) AS a_kills_b,
    (SELECT count(*) FROM kills WHERE killer = account_b AND victim = account_a) AS b_kills_a
FROM pairs
