-- The events whose content an earlier delivery had under another id.
-- uses: event_dedup
SELECT
    event_id,
    event_type,
    match_id,
    event_time,
    first_value(event_id) OVER same_content AS original_event_id,
    (epoch_us(kafka_timestamp) - epoch_us(min(kafka_timestamp) OVER same_content)) / 1e6 AS delay_seconds
FROM event_dedup
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND match_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same_content AS (
    PARTITION BY event_type, match_id, event_time, payload
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset
)
QUALIFY row_number() OVER same_content > 1
