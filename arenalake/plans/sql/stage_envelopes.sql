-- The envelopes of day files, topic and Bronze, numbered in delivery order within each stage.
-- uses: file_envelopes topic_envelopes
SELECT 'files' AS stage, row_number() OVER (ORDER BY file_name, position) AS delivery, *
FROM file_envelopes
UNION ALL BY NAME
SELECT
    'topic' AS stage,
    row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS delivery,
    *
FROM topic_envelopes
UNION ALL BY NAME
SELECT
    'bronze' AS stage,
    row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS delivery,
    *
FROM bronze_events
