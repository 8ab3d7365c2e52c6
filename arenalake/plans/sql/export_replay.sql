-- The envelopes of Bronze, which exporting and replaying must give back unchanged.
SELECT event_id, event_type, match_id, event_time, payload FROM bronze_events
