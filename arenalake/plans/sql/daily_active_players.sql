-- Daily, new and trailing seven-day players.
-- uses: active_dates
SELECT *, active_players / weekly_players AS stickiness
FROM (
    SELECT
        activity_date,
        count(*) AS active_players,
        count(*) FILTER (activity_date = first_date) AS new_players,
        (
            SELECT count(DISTINCT w.account_id)
            FROM active_dates w
            WHERE w.activity_date BETWEEN d.activity_date - 6 AND d.activity_date
        ) AS weekly_players
    FROM (SELECT *, min(activity_date) OVER (PARTITION BY account_id) AS first_date FROM active_dates) d
    GROUP BY activity_date
)
