-- Event types by frequency, with their earliest delivery.
-- uses: stage_envelopes
SELECT
    event_type,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS row_share,
    count(DISTINCT match_id) AS match_count,
    row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST)::INT AS frequency_rank,
    first(event_id ORDER BY delivery) AS sample_event_id,
    left(first(payload ORDER BY delivery), 2000) AS sample_payload
FROM stage_envelopes
WHERE stage = 'bronze'
GROUP BY event_type
