-- Player statistics over merged kills and profiles, compared with the old ones.
-- uses: player_stats player_totals_by_source updated_profile_history
WITH new AS (
    SELECT t.* EXCLUDE (source), h.nickname, h.tier AS current_tier
    FROM player_totals_by_source t
    LEFT JOIN updated_profile_history h ON h.account_id = t.account_id AND h.is_current
    WHERE source = 'merged'
)
SELECT
    new.*,
    CASE
        WHEN old.account_id IS NULL THEN 'inserted'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM new
LEFT JOIN player_stats old USING (account_id)
