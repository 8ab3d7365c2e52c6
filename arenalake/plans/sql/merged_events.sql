-- The events of Bronze, and those of the topic whose ids Bronze lacks.
-- uses: deliveries typed_events
SELECT *, false AS is_new FROM typed_events
UNION ALL
SELECT d.*, true
FROM deliveries d
ANTI JOIN typed_events old ON d.event_id IS NOT DISTINCT FROM old.event_id
WHERE d.stage = 'topic' AND d.is_first_of_id
