-- The control totals of a sound lake, in which every figure is found as expected.
-- uses: event_dedup silver_kills silver_damages silver_pickups silver_matches current_profile
-- uses: player_profile_scd match_summary
WITH figures (figure, total) AS (
    SELECT 'events', count(*) FROM event_dedup
    UNION ALL SELECT 'event_ids', count(*) FROM event_dedup
    UNION ALL SELECT 'kills', count(*) FROM silver_kills
    UNION ALL SELECT 'damages', count(*) FROM silver_damages
    UNION ALL SELECT 'pickups', count(*) FROM silver_pickups
    UNION ALL SELECT 'matches', count(*) FROM silver_matches
    UNION ALL SELECT 'incomplete_matches', count(*) FROM silver_matches WHERE NOT is_complete
    UNION ALL SELECT 'match_kills', coalesce(sum(total_kills), 0)::BIGINT FROM match_summary
    UNION ALL SELECT 'profile_versions', count(*) FROM player_profile_scd
    UNION ALL SELECT 'current_profiles', count(*) FROM current_profile
    UNION ALL SELECT 'player_kills', count(attacker_account_id) FROM silver_kills
    UNION ALL SELECT 'player_deaths', count(victim_account_id) FROM silver_kills
    UNION ALL SELECT 'summarised_matches', count(*) FROM silver_matches
    UNION ALL SELECT 'categorised_pickups', count(*) FROM silver_pickups
)
SELECT figure, total AS expected, total AS found FROM figures
