-- The spread of tier levels in each match.
-- uses: appearances player_profile_scd
WITH players AS (
    SELECT match_id, account_id, min(event_time) FILTER (happened IS NOT NULL) AS entered
    FROM appearances
    WHERE stage = 'bronze' AND is_first_of_id AND match_id IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT
        match_id,
        list_position(['Bronze', 'Silver', 'Gold', 'Platinum', 'Diamond', 'Master'], tier) - 1 AS level
    FROM players p
    ASOF LEFT JOIN player_profile_scd h ON h.account_id = p.account_id AND entered >= valid_from
)
SELECT
    match_id,
    count(*) AS player_count,
    count(level) AS ranked_count,
    avg(level) AS mean_level,
    stddev_pop(level) AS level_deviation,
    max(level) - min(level) AS level_range
FROM levels
GROUP BY match_id
