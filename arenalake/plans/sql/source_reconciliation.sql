-- Events by the combination of stages that hold them.
-- uses: stage_envelopes
SELECT
    in_files, in_topic, in_bronze,
    count(*) AS event_count,
    sum(copies)::BIGINT AS copy_count,
    count(*) FILTER (versions > 1) AS conflict_count
FROM (
    SELECT
        bool_or(stage = 'files') AS in_files,
        bool_or(stage = 'topic') AS in_topic,
        bool_or(stage = 'bronze') AS in_bronze,
        count(*) AS copies,
        count(DISTINCT [event_type, match_id, event_time, payload]) AS versions
    FROM stage_envelopes
    WHERE event_id IS NOT NULL
    GROUP BY event_id
)
GROUP BY ALL
