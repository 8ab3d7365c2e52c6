-- The Type 2 history of nicknames and tiers.
-- uses: settled_snapshots
SELECT
    account_id,
    nickname,
    tier,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM settled_snapshots
    WINDOW in_order AS (PARTITION BY account_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER in_order = 1
        OR nickname IS DISTINCT FROM lag(nickname) OVER in_order
        OR tier IS DISTINCT FROM lag(tier) OVER in_order
)
