-- The earliest delivery of each event id.
SELECT *
FROM bronze_events
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
) = 1
