-- The quality figures as of each ingestion day.
-- uses: event_dedup
WITH matches AS (
    SELECT
        min(ingestion_date) FILTER (event_type = 'LogMatchStart') AS started,
        min(ingestion_date) FILTER (event_type = 'LogMatchEnd' AND event_time IS NOT NULL) AS ended
    FROM event_dedup
    WHERE match_id IS NOT NULL
    GROUP BY match_id
), figures AS (
    SELECT
        day,
        (SELECT count(*) FROM bronze_events WHERE ingestion_date <= day) AS delivered,
        (SELECT count(*) FROM event_dedup WHERE ingestion_date <= day) AS total_events,
        (SELECT count(*) FROM matches WHERE started <= day) AS started_matches,
        (SELECT count(*) FROM matches WHERE started <= day AND ended <= day) AS closed
    FROM (SELECT DISTINCT ingestion_date AS day FROM bronze_events)
)
SELECT
    day AS ingestion_date,
    total_events,
    delivered - total_events AS duplicate_count,
    started_matches,
    started_matches - closed AS open_matches,
    open_matches / greatest(started_matches, 1) AS loss_ratio
FROM figures
