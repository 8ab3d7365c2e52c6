-- The updated profile history, compared with the old one.
-- uses: player_profile_scd updated_profile_history
SELECT
    new.*,
    CASE
        WHEN old.account_id IS NULL THEN 'inserted'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM updated_profile_history new
LEFT JOIN player_profile_scd old USING (account_id, valid_from)
