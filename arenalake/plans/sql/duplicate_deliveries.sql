-- Events delivered more than once.
SELECT
    event_id,
    count(*) AS delivery_count,
    count(DISTINCT [event_type, match_id, event_time, payload]) AS version_count,
    count(DISTINCT kafka_partition) AS partition_count,
    count(DISTINCT ingestion_date) AS day_count,
    min(kafka_timestamp) AS first_timestamp,
    max(kafka_timestamp) AS last_timestamp
FROM bronze_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
