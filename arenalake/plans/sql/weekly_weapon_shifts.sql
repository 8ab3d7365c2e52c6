-- Each weapon's share of the kills in a week and in the week before.
-- uses: kill_events
WITH weekly AS (
    SELECT date_trunc('week', happened)::DATE AS monday, weapon, count(*) AS kills
    FROM kill_events
    GROUP BY ALL
), weeks AS (
    SELECT monday, sum(kills) AS kills FROM weekly GROUP BY monday
), paired AS (
    SELECT
        coalesce(this.monday, past.monday + 7) AS week_start,
        coalesce(this.weapon, past.weapon) AS weapon,
        coalesce(this.kills, 0) AS kill_count,
        coalesce(past.kills, 0) AS previous_count
    FROM weekly this
    FULL JOIN weekly past ON this.monday = past.monday + 7 AND this.weapon IS NOT DISTINCT FROM past.weapon
), shares AS (
    SELECT
        paired.* EXCLUDE (previous_count),
        kill_count / this.kills AS kill_share,
        previous_count / past.kills AS previous_share,
        (kill_count + previous_count) / (this.kills + past.kills) AS pooled,
        sqrt(pooled * (1 - pooled) * (1 / this.kills + 1 / past.kills)) AS standard_error
    FROM paired
    JOIN weeks this ON this.monday = week_start
    JOIN weeks past ON past.monday = week_start - 7
)
SELECT
    * EXCLUDE (pooled, standard_error),
    coalesce((kill_share - previous_share) / nullif(standard_error, 0), 0) AS shift_z
FROM shares
