-- Rows by ingestion day and event day.
-- uses: deliveries
SELECT
    ingestion_date,
    happened::DATE AS event_date,
    (ingestion_date - happened::DATE)::INT AS days_late,
    count(*) AS row_count,
    count(DISTINCT match_id) AS match_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ingestion_date) AS day_share,
    max(epoch_us(kafka_timestamp) - epoch_us(happened)) / 1e6 AS max_lag_seconds
FROM deliveries
WHERE stage = 'bronze'
GROUP BY ingestion_date, happened::DATE
