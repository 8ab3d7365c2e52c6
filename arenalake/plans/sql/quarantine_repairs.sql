-- The quarantined records that are sound once their type, time, match id and key are cured.
-- uses: topic_envelopes envelope_quarantine
WITH cured AS (
    SELECT
        r.*,
        known.name AS cured_type,
        coalesce(match_id, try(decode(record_key))) AS cured_match,
        CASE WHEN regexp_full_match(event_time, '\d{13}')
            THEN replace(strftime(epoch_ms(event_time::BIGINT), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            ELSE regexp_replace(event_time, '^\s*(\S{10})[ T](\S+?)Z?\s*$', '\1T\2')
        END AS cured_time
    FROM topic_envelopes r
    SEMI JOIN envelope_quarantine USING (kafka_partition, kafka_offset)
    JOIN unnest(
        ['LogMatchStart', 'LogMatchEnd', 'LogPlayerKillV2', 'LogPlayerTakeDamage', 'LogItemPickup']
    ) known (name) ON lower(known.name) = lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g'))
)
SELECT
    event_id,
    cured_type AS event_type,
    cured_match AS match_id,
    cured_time AS event_time,
    payload,
    kafka_partition,
    kafka_offset,
    kafka_timestamp,
    concat_ws(
        ',',
        CASE WHEN cured_type <> cured.event_type THEN 'event_type' END,
        CASE WHEN cured.match_id IS NULL THEN 'match_id' END,
        CASE WHEN cured_time <> cured.event_time THEN 'event_time' END,
        CASE WHEN record_key IS DISTINCT FROM encode(cured_match) THEN 'record_key' END
    ) AS repaired_fields
FROM cured
WHERE event_id IS NOT NULL
    AND cured_match IS NOT NULL
    AND regexp_full_match(cured_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
    AND try_cast(cured_time AS TIMESTAMP) >= '0001-01-01'
    AND json_type(try_cast(coalesce(payload, '{}') AS JSON)) = 'OBJECT'
