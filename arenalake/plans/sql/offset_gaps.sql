-- Missing ranges of offsets.
SELECT
    kafka_partition,
    lag(kafka_offset) OVER in_order + 1 AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing_count,
    lag(kafka_timestamp) OVER in_order AS before_timestamp,
    kafka_timestamp AS after_timestamp
FROM bronze_events
WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
