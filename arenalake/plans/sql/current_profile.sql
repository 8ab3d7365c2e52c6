-- Each account's present nickname and tier.
-- uses: player_profile_scd
SELECT account_id, nickname, tier AS current_tier FROM player_profile_scd WHERE is_current
