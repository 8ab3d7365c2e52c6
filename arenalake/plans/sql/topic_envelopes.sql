-- Every topic record with its decoded envelope.
SELECT
    envelope ->> 'event_id' AS event_id,
    envelope ->> 'event_type' AS event_type,
    envelope ->> 'match_id' AS match_id,
    envelope ->> 'event_time' AS event_time,
    envelope ->> 'payload' AS payload,
    coalesce(json_type(envelope) = 'OBJECT', false) AS is_object,
    * EXCLUDE (envelope)
FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS envelope FROM topic_records)
