-- The payload fields and JSON kinds of each event type.
-- uses: typed_events
WITH declared (event_type, texts, numbers) AS (
    VALUES
        ('LogMatchStart', ['map_name', 'mode'], ['team_size']),
        ('LogMatchEnd', [], ['duration_seconds', 'survivor_count']),
        (
            'LogPlayerKillV2',
            ['attacker_account_id', 'attacker_nickname', 'victim_account_id', 'victim_nickname', 'weapon'],
            ['distance']
        ),
        ('LogPlayerTakeDamage', ['attacker_account_id', 'victim_account_id', 'damage_type'], ['damage']),
        ('LogItemPickup', ['account_id', 'nickname', 'item_id', 'category'], [])
), members AS (
    SELECT
        delivery, event_type, ingestion_date,
        generate_subscripts(json_keys(fields), 1) AS place,
        unnest(json_keys(fields)) AS field_name,
        unnest(json_type(fields, '$.*')) AS found
    FROM typed_events
    WHERE json_type(fields) = 'OBJECT'
), kinds AS (
    SELECT
        *,
        CASE
            WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found)
        END AS json_kind
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY delivery, field_name)
)
SELECT
    event_type, field_name, json_kind,
    count(*) AS event_count,
    min(ingestion_date) AS first_seen,
    max(ingestion_date) AS last_seen,
    CASE
        WHEN list_contains(texts, field_name) THEN if(json_kind IN ('null', 'string'), 'ok', 'mistyped')
        WHEN list_contains(numbers, field_name) THEN if(json_kind IN ('null', 'number'), 'ok', 'mistyped')
        ELSE 'undeclared'
    END AS status
FROM kinds
LEFT JOIN declared USING (event_type)
GROUP BY ALL
