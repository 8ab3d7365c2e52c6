-- Broken and late records per hour of broker time.
-- uses: deliveries
SELECT
    to_timestamp(floor(epoch(kafka_timestamp) / 3600) * 3600) AS hour_start,
    count(*) AS record_count,
    count(*) FILTER (
        event_id IS NULL OR event_type IS NULL OR match_id IS NULL OR event_time IS NULL
    ) AS broken_count,
    count(*) FILTER (epoch_us(happened + INTERVAL 10 MINUTE) < epoch_us(kafka_timestamp)) AS late_count,
    broken_count * 50 > record_count OR late_count * 10 > record_count AS is_alert
FROM deliveries
WHERE stage = 'topic'
GROUP BY hour_start
