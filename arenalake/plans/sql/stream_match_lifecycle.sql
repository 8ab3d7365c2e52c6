-- The status of each match at the end of the topic.
-- uses: deliveries
SELECT
    *,
    CASE
        WHEN start_time IS NULL THEN 'orphan_end'
        WHEN end_time IS NOT NULL THEN 'complete'
        WHEN epoch_us(start_time + INTERVAL 1 HOUR)
            < (SELECT epoch_us(max(kafka_timestamp)) FROM topic_records) THEN 'lost'
        ELSE 'running'
    END AS status
FROM (
    SELECT
        match_id,
        min(happened) FILTER (event_type = 'LogMatchStart') AS start_time,
        min(happened) FILTER (event_type = 'LogMatchEnd') AS end_time
    FROM deliveries
    WHERE stage = 'topic' AND match_id IS NOT NULL
    GROUP BY match_id
)
WHERE start_time IS NOT NULL OR end_time IS NOT NULL
