-- One snapshot per known account and date.
SELECT account_id, snapshot_date, nickname, tier
FROM profile_snapshots
WHERE account_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, snapshot_date ORDER BY tier DESC NULLS LAST, nickname DESC NULLS LAST
) = 1
