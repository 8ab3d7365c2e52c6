-- The profile history over the old snapshots and their updates together.
WITH combined AS (
    SELECT *
    FROM (SELECT 1 AS edition, * FROM profile_snapshots UNION ALL SELECT 2, * FROM profile_updates)
    WHERE account_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, snapshot_date
        ORDER BY edition DESC, tier DESC NULLS LAST, nickname DESC NULLS LAST
    ) = 1
)
SELECT
    account_id,
    nickname,
    tier,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM combined
    WINDOW in_order AS (PARTITION BY account_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER in_order = 1
        OR nickname IS DISTINCT FROM lag(nickname) OVER in_order
        OR tier IS DISTINCT FROM lag(tier) OVER in_order
)
