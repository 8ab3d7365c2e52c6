-- Every hour against the lower median of the same hour on the last seven earlier days when it had records.
WITH counts AS (
    SELECT date_trunc('hour', timezone('UTC', kafka_timestamp)) AS hour, count(*) AS records
    FROM bronze_events
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts
), earlier AS (
    SELECT calendar.hour, counts.records
    FROM calendar
    JOIN counts ON counts.hour::TIME = calendar.hour::TIME AND counts.hour < calendar.hour
    QUALIFY row_number() OVER (PARTITION BY calendar.hour ORDER BY counts.hour DESC) <= 7
), judged AS (
    SELECT timezone('UTC', hour) AS hour_start, coalesce(records, 0) AS record_count, usual_count
    FROM calendar
    LEFT JOIN counts USING (hour)
    LEFT JOIN (SELECT hour, quantile_disc(records, 0.5) AS usual_count FROM earlier GROUP BY hour) USING (hour)
)
SELECT
    *,
    CASE
        WHEN record_count = 0 THEN 'silent'
        WHEN usual_count IS NULL THEN 'unknown'
        WHEN record_count * 2 < usual_count THEN 'low'
        WHEN record_count > usual_count * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM judged
