-- The snapshots, which JSON files must give back unchanged.
SELECT account_id, nickname, season, tier, snapshot_date FROM profile_snapshots
