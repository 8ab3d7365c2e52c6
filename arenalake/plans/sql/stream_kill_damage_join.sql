-- Kills with the hits of the ten seconds before them.
-- uses: deliveries
WITH timed AS (
    SELECT * FROM deliveries WHERE stage = 'topic' AND is_first_copy AND happened IS NOT NULL
)
SELECT
    k.event_id AS kill_event_id,
    k.match_id,
    k.happened AS kill_time,
    d.event_id AS damage_event_id,
    d.happened AS damage_time,
    d.damage
FROM timed k
LEFT JOIN timed d
    ON d.event_type = 'LogPlayerTakeDamage'
    AND d.match_id = k.match_id
    AND d.attacker_account_id = k.attacker_account_id
    AND d.victim_account_id = k.victim_account_id
    AND d.happened BETWEEN k.happened - INTERVAL 10 SECOND AND k.happened
WHERE k.event_type = 'LogPlayerKillV2'
