-- Each player's most frequent killer and victim.
-- uses: silver_kills
WITH sides (account_id, opponent, won) AS (
    SELECT attacker_account_id, victim_account_id, true FROM silver_kills
    UNION ALL
    SELECT victim_account_id, attacker_account_id, false FROM silver_kills
), records AS (
    SELECT account_id, opponent, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM sides
    WHERE account_id <> opponent
    GROUP BY ALL
)
SELECT
    account_id,
    count(*) AS opponent_count,
    first(opponent ORDER BY losses DESC, opponent) FILTER (losses > 0) AS nemesis_account_id,
    max(losses) AS deaths_to_nemesis,
    first(opponent ORDER BY wins DESC, opponent) FILTER (wins > 0) AS prey_account_id,
    max(wins) AS kills_of_prey
FROM records
GROUP BY account_id
