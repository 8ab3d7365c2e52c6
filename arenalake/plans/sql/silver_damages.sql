-- The fact table of hits.
-- uses: typed_events
SELECT event_id, match_id, event_time, attacker_account_id, victim_account_id, damage, damage_type
FROM typed_events
WHERE event_type = 'LogPlayerTakeDamage'
