-- The snapshots of each date by what becomes of them.
-- uses: settled_snapshots
WITH compared AS (
    SELECT
        snapshot_date,
        kept.account_id,
        kept.tier,
        s.tier IS DISTINCT FROM kept.tier OR s.nickname IS DISTINCT FROM kept.nickname AS differs
    FROM profile_snapshots s
    LEFT JOIN settled_snapshots kept USING (account_id, snapshot_date)
)
SELECT
    snapshot_date,
    count(*) AS row_count,
    count(DISTINCT account_id) AS kept_count,
    count(account_id) - kept_count AS surplus_count,
    row_count - count(account_id) AS unusable_count,
    count(DISTINCT account_id) FILTER (differs) AS conflict_count,
    kept_count - count(DISTINCT account_id) FILTER (
        tier IN ('Bronze', 'Silver', 'Gold', 'Platinum', 'Diamond', 'Master')
    ) AS odd_tier_count
FROM compared
GROUP BY snapshot_date
