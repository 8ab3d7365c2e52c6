-- Player totals with current profiles.
-- uses: player_totals_by_source current_profile
SELECT * EXCLUDE (source)
FROM player_totals_by_source
LEFT JOIN current_profile USING (account_id)
WHERE source = 'bronze'
