-- The fact table of item pickups.
-- uses: typed_events
SELECT event_id, match_id, event_time, account_id, nickname, item_id, category
FROM typed_events
WHERE event_type = 'LogItemPickup'
