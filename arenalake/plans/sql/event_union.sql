-- The envelopes of all three stages.
-- uses: stage_envelopes
SELECT stage, event_id, event_type, match_id, event_time, payload FROM stage_envelopes
