-- Matches per hour. A peak can only begin with the hour or with a start.
-- uses: typed_events
WITH spans AS (
    SELECT
        min(happened) FILTER (event_type = 'LogMatchStart') AS started,
        min(happened) FILTER (event_type = 'LogMatchEnd') AS ended
    FROM typed_events
    WHERE match_id IS NOT NULL
    GROUP BY match_id
    HAVING started < ended
), running AS (
    SELECT *, unnest(range(date_trunc('hour', started), ended, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
)
SELECT
    hour_start,
    count(*) AS running_matches,
    count(*) FILTER (started >= hour_start) AS started_matches,
    max((SELECT count(*) FROM spans s WHERE s.started <= moment AND moment < s.ended)) AS peak_matches
FROM (SELECT *, greatest(started, hour_start) AS moment FROM running)
GROUP BY hour_start
