-- Every envelope of the valid day files, with its position in its file.
-- uses: file_arrays
SELECT
    file_name,
    position,
    envelope ->> 'event_id' AS event_id,
    envelope ->> 'event_type' AS event_type,
    envelope ->> 'match_id' AS match_id,
    envelope ->> 'event_time' AS event_time,
    envelope ->> 'payload' AS payload
FROM (
    SELECT file_name, generate_subscripts(envelopes, 1) AS position, unnest(envelopes) AS envelope
    FROM file_arrays
)
