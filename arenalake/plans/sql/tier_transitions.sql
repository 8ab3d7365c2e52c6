-- Moves between tiers.
-- uses: settled_snapshots
SELECT
    snapshot_date, from_tier, to_tier,
    count(*) AS account_count,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_tier) AS move_share
FROM (
    SELECT snapshot_date, lag(tier) OVER in_order AS from_tier, tier AS to_tier
    FROM settled_snapshots
    WINDOW in_order AS (PARTITION BY account_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER in_order > 1
)
GROUP BY snapshot_date, from_tier, to_tier
