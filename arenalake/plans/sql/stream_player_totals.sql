-- Kills and deaths on the topic per account.
-- uses: appearances
SELECT
    account_id,
    count(*) FILTER (role = 'attacker') AS kill_count,
    count(*) FILTER (role = 'victim') AS death_count,
    kill_count / greatest(death_count, 1) AS kd_ratio,
    max(happened) AS last_fight_time
FROM appearances
WHERE stage = 'topic' AND is_first_of_id AND event_type = 'LogPlayerKillV2'
GROUP BY account_id
