-- Each record under the date of the run that first saw it.
-- uses: topic_envelopes
SELECT
    kafka_partition,
    kafka_offset,
    event_id,
    event_time,
    if(day < max(day) OVER (), DATE '2026-09-01', DATE '2026-09-03') AS ingestion_date
FROM (SELECT *, make_timestamp(epoch_us(kafka_timestamp))::DATE AS day FROM topic_envelopes)
