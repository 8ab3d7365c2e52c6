-- The faults of each match.
-- uses: typed_events
WITH matches AS (
    SELECT
        match_id,
        count(*) AS events,
        count(*) FILTER (event_type = 'LogMatchStart') AS starts,
        count(*) FILTER (event_type = 'LogMatchEnd') AS ends,
        min(happened) FILTER (event_type = 'LogMatchStart') AS started,
        min(happened) FILTER (event_type = 'LogMatchEnd') AS ended,
        min(duration_seconds) FILTER (event_type = 'LogMatchEnd')::BIGINT AS duration
    FROM typed_events
    WHERE match_id IS NOT NULL
    GROUP BY match_id
), spans AS (
    SELECT * FROM matches WHERE starts = 1 AND ends = 1 AND started IS NOT NULL AND ended IS NOT NULL
)
SELECT match_id, 'no_start' AS issue, events AS event_count FROM matches WHERE starts = 0
UNION ALL SELECT match_id, 'no_end', events FROM matches WHERE ends = 0
UNION ALL SELECT match_id, 'many_starts', starts FROM matches WHERE starts > 1
UNION ALL SELECT match_id, 'many_ends', ends FROM matches WHERE ends > 1
UNION ALL SELECT match_id, 'end_before_start', 1 FROM spans WHERE ended < started
UNION ALL
SELECT match_id, 'duration_mismatch', 1
FROM spans
WHERE abs(epoch_us(ended) - epoch_us(started) - duration * 1000000) > 1000000
UNION ALL
SELECT match_id, 'outside_events', count(*)
FROM spans
JOIN typed_events USING (match_id)
WHERE happened < started OR happened > ended
GROUP BY match_id
