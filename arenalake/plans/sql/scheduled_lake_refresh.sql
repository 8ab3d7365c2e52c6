-- The figures of a lake refreshed from Bronze alone, and again with the topic's backlog ingested.
-- uses: deliveries
WITH delivered AS (
    SELECT run_number, deliveries.*
    FROM deliveries
    JOIN (VALUES (1, 'bronze'), (2, 'bronze'), (2, 'topic')) AS runs (run_number, stage) USING (stage)
), events AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY run_number, event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset, stage
    ) = 1
), kills AS (
    SELECT * FROM events WHERE event_type = 'LogPlayerKillV2'
), matches AS (
    SELECT starts.run_number, starts.match_id, ends.event_time IS NULL AS is_lost
    FROM events AS starts
    LEFT JOIN (SELECT * FROM events WHERE event_type = 'LogMatchEnd') AS ends USING (run_number, match_id)
    WHERE starts.event_type = 'LogMatchStart'
), players AS (
    SELECT run_number, unnest([attacker_account_id, victim_account_id]) AS account_id FROM kills
), figures AS (
    SELECT
        run AS run_number,
        (SELECT count(*) FROM delivered WHERE run_number = run) AS bronze_rows,
        (SELECT count(*) FROM kills WHERE run_number = run) AS kill_rows,
        (SELECT count(*) FROM events WHERE run_number = run AND event_type = 'LogPlayerTakeDamage')
            AS damage_rows,
        (SELECT count(*) FROM events WHERE run_number = run AND event_type = 'LogItemPickup') AS pickup_rows,
        (SELECT count(DISTINCT account_id) FROM players WHERE run_number = run) AS player_rows,
        (SELECT count(*) FROM events WHERE run_number = run) AS total_events,
        (SELECT count(*) FROM matches WHERE run_number = run) AS total_matches,
        (SELECT count(*) FROM matches WHERE run_number = run AND is_lost) AS incomplete_matches,
        (SELECT count(attacker_account_id) FROM kills WHERE run_number = run) AS player_kills,
        (SELECT count(*) FROM matches JOIN kills USING (run_number, match_id) WHERE run_number = run)
            AS match_kills
    FROM (VALUES (1), (2)) AS runs (run)
), measured AS (
    SELECT
        *,
        bronze_rows - total_events AS duplicate_count,
        incomplete_matches / greatest(total_matches, 1) AS loss_ratio
    FROM figures
)
SELECT
    run_number, bronze_rows, kill_rows, damage_rows, pickup_rows, player_rows,
    total_events, duplicate_count, total_matches, incomplete_matches, loss_ratio,
    player_kills, match_kills, pickup_rows AS category_pickups,
    (
        SELECT coalesce(list(rule_name ORDER BY rule_name), [])
        FROM quality_limits
        WHERE max_value < CASE metric
            WHEN 'duplicate_count' THEN duplicate_count
            WHEN 'incomplete_matches' THEN incomplete_matches
            WHEN 'loss_ratio' THEN loss_ratio
            WHEN 'total_events' THEN total_events
            WHEN 'total_matches' THEN total_matches
        END
    ) AS breached_rules
FROM measured
