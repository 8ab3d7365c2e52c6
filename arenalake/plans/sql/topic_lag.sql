-- The records of each topic partition beyond Bronze's last offset.
SELECT
    kafka_partition,
    stored_offset,
    max(kafka_offset) AS latest_offset,
    count(*) FILTER (is_waiting) AS waiting_records,
    coalesce(sum(octet_length(record_value)) FILTER (is_waiting), 0)::BIGINT AS waiting_bytes,
    min(kafka_timestamp) FILTER (is_waiting) AS waiting_since,
    coalesce(min(kafka_offset) FILTER (is_waiting) - stored_offset - 1, 0) AS skipped_offsets
FROM (
    SELECT *, coalesce(kafka_offset > stored_offset, true) AS is_waiting
    FROM topic_records
    LEFT JOIN (
        SELECT kafka_partition, max(kafka_offset) AS stored_offset FROM bronze_events GROUP BY ALL
    ) USING (kafka_partition)
)
GROUP BY kafka_partition, stored_offset
