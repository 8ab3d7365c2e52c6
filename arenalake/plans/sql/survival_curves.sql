-- The Kaplan-Meier estimate of staying alive, by mode and minute since the start of the match.
-- uses: typed_events appearances
WITH matches AS (
    SELECT
        match_id,
        min(mode) FILTER (event_type = 'LogMatchStart') AS mode,
        min(happened) FILTER (event_type = 'LogMatchStart') AS started,
        min(happened) FILTER (event_type = 'LogMatchEnd') AS ended
    FROM typed_events
    GROUP BY match_id
), players AS (
    SELECT
        match_id,
        min(happened) FILTER (role = 'victim' AND event_type = 'LogPlayerKillV2') AS died,
        max(happened) AS last_seen
    FROM appearances
    WHERE stage = 'bronze' AND is_first_of_id
    GROUP BY match_id, account_id
), stays AS (
    SELECT mode, died, date_sub('minute', started, coalesce(died, ended, last_seen)) AS minute
    FROM players
    JOIN matches USING (match_id)
    WHERE coalesce(died, ended, last_seen) >= started
), minutes AS (
    SELECT
        mode,
        minute,
        (SELECT count(*) FROM stays o WHERE o.mode IS NOT DISTINCT FROM s.mode AND o.minute >= s.minute)
            AS at_risk,
        count(died) AS death_count
    FROM stays s
    GROUP BY mode, minute
)
SELECT *, product(1 - death_count / at_risk) OVER (PARTITION BY mode ORDER BY minute) AS survival
FROM minutes
