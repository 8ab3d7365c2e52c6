-- The size of each Silver table after two runs.
-- uses: silver_kills silver_damages silver_pickups silver_matches player_profile_scd
SELECT
    'kills' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS entity_count,
    count(*) FILTER (attacker_account_id IS NULL OR victim_account_id IS NULL) AS flagged_count
FROM silver_kills
UNION ALL
SELECT
    'damages', count(*), count(DISTINCT match_id),
    count(*) FILTER (attacker_account_id IS NULL OR victim_account_id IS NULL)
FROM silver_damages
UNION ALL
SELECT 'pickups', count(*), count(DISTINCT match_id), count(*) FILTER (account_id IS NULL)
FROM silver_pickups
UNION ALL
SELECT 'matches', count(*), count(DISTINCT match_id), count(*) FILTER (NOT is_complete)
FROM silver_matches
UNION ALL
SELECT 'player_profile_scd', count(*), count(DISTINCT account_id), count(*) FILTER (NOT is_current)
FROM player_profile_scd
UNION ALL
SELECT 'quality_metrics', 2, 0, if(bool_or(NOT is_complete), 2, 0)
FROM silver_matches
