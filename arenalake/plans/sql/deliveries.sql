-- The envelopes of all stages with typed payload fields, their readable time as `happened`, and
-- flags for the first delivery of each id and of each whole envelope.
-- uses: stage_envelopes
SELECT
    *,
    delivery = min(delivery) OVER (PARTITION BY stage, event_id) AS is_first_of_id,
    delivery = min(delivery) OVER (
        PARTITION BY stage, event_id, event_type, match_id, event_time, payload
    ) AS is_first_copy,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            AND event_time >= '0001'
        THEN try_cast(event_time AS TIMESTAMP) END AS happened,
    fields ->> 'map_name' AS map_name,
    fields ->> 'mode' AS mode,
    fields ->> 'attacker_account_id' AS attacker_account_id,
    fields ->> 'attacker_nickname' AS attacker_nickname,
    fields ->> 'victim_account_id' AS victim_account_id,
    fields ->> 'victim_nickname' AS victim_nickname,
    fields ->> 'weapon' AS weapon,
    fields ->> 'damage_type' AS damage_type,
    fields ->> 'account_id' AS account_id,
    fields ->> 'nickname' AS nickname,
    fields ->> 'item_id' AS item_id,
    fields ->> 'category' AS category,
    try_cast((fields -> 'distance')::VARCHAR AS DOUBLE) AS distance,
    try_cast((fields -> 'damage')::VARCHAR AS DOUBLE) AS damage,
    try_cast(regexp_extract(fields -> 'team_size', '^-?\d+$') AS INT) AS team_size,
    try_cast(regexp_extract(fields -> 'duration_seconds', '^-?\d+$') AS INT) AS duration_seconds,
    try_cast(regexp_extract(fields -> 'survivor_count', '^-?\d+$') AS INT) AS survivor_count
FROM (SELECT *, try_cast(payload AS JSON) AS fields FROM stage_envelopes)
