-- What each day file holds.
-- uses: file_arrays file_envelopes
SELECT
    file_name,
    envelopes IS NOT NULL AS is_valid,
    count(position) AS envelope_count,
    count(DISTINCT event_id) AS event_id_count,
    count(DISTINCT match_id) AS match_count,
    count(position) FILTER (
        event_id IS NULL OR event_type IS NULL OR match_id IS NULL OR event_time IS NULL
    ) AS incomplete_count
FROM file_arrays
LEFT JOIN file_envelopes USING (file_name)
GROUP BY ALL
