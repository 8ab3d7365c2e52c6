-- Anonymous mentions and the accounts that share their nickname and match.
-- uses: typed_events kill_events
WITH mentions (event_id, role_name, match_id, nickname, account_id) AS (
    SELECT event_id, 'attacker', match_id, attacker_nickname, attacker_account_id FROM kill_events
    UNION ALL
    SELECT event_id, 'victim', match_id, victim_nickname, victim_account_id FROM kill_events
    UNION ALL
    SELECT event_id, 'picker', match_id, nickname, account_id
    FROM typed_events WHERE event_type = 'LogItemPickup'
)
SELECT
    m.event_id, m.role_name, m.match_id, m.nickname,
    count(DISTINCT other.account_id) AS candidate_count,
    if(count(DISTINCT other.account_id) = 1, min(other.account_id), NULL) AS recovered_account_id
FROM mentions m
LEFT JOIN mentions other USING (match_id, nickname)
WHERE m.account_id IS NULL
GROUP BY ALL
