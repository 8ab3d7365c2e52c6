-- Returning players by first active date.
-- uses: active_dates
WITH cohorts AS (
    SELECT account_id, min(activity_date) AS cohort_date,
        count(*) OVER (PARTITION BY min(activity_date)) AS cohort_size
    FROM active_dates
    GROUP BY account_id
)
SELECT
    cohort_date,
    (activity_date - cohort_date)::INT AS day_offset,
    count(*) AS retained_players,
    cohort_size,
    count(*) / cohort_size AS retention_rate
FROM active_dates
JOIN cohorts USING (account_id)
GROUP BY cohort_date, activity_date, cohort_size
