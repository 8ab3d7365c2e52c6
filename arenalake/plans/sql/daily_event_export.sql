-- Every Bronze envelope with the day on which its match started.
-- uses: deliveries
SELECT
    min(happened) FILTER (event_type = 'LogMatchStart' AND match_id IS NOT NULL)
        OVER (PARTITION BY match_id)::DATE AS export_day,
    event_id, event_type, match_id, event_time, payload
FROM deliveries
WHERE stage = 'bronze'
