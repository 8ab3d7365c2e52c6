-- The records that fail a check, with the first reason.
-- uses: deliveries
SELECT
    kafka_partition,
    kafka_offset,
    CASE
        WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN event_id IS NULL OR event_type IS NULL OR match_id IS NULL OR event_time IS NULL
            THEN 'missing_field'
        WHEN event_type NOT IN (
            'LogMatchStart', 'LogMatchEnd', 'LogPlayerKillV2', 'LogPlayerTakeDamage', 'LogItemPickup'
        ) THEN 'unknown_type'
        WHEN happened IS NULL THEN 'bad_time'
        WHEN payload IS NOT NULL AND json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN record_key IS DISTINCT FROM encode(match_id) THEN 'key_mismatch'
    END AS reason,
    event_id,
    coalesce(octet_length(record_value), 0) AS value_bytes
FROM deliveries
WHERE stage = 'topic' AND reason IS NOT NULL
