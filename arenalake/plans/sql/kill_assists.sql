-- Third players who hit the victim in the 30 seconds before a kill.
-- uses: typed_events kill_events
SELECT
    k.event_id AS kill_event_id,
    d.attacker_account_id AS assist_account_id,
    match_id,
    victim_account_id,
    count(*) AS hit_count,
    coalesce(sum(d.damage), 0) AS assist_damage
FROM kill_events k
JOIN typed_events d USING (match_id, victim_account_id)
WHERE d.event_type = 'LogPlayerTakeDamage'
    AND d.happened BETWEEN k.happened - INTERVAL 30 SECOND AND k.happened
    AND d.attacker_account_id <> victim_account_id
    AND d.attacker_account_id IS DISTINCT FROM k.attacker_account_id
GROUP BY ALL
