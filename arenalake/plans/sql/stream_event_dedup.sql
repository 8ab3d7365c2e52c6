-- The earliest delivery of each event id on the topic.
-- uses: deliveries
SELECT
    event_id, event_type, match_id, event_time, payload,
    kafka_partition, kafka_offset, kafka_timestamp
FROM deliveries
WHERE stage = 'topic' AND is_first_of_id
