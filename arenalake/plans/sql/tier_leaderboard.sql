-- The ten best players of each tier.
-- uses: player_stats
SELECT
    current_tier,
    row_number() OVER (
        PARTITION BY current_tier ORDER BY kd_ratio DESC, kill_count DESC, account_id
    )::INT AS place,
    account_id, nickname, kill_count, death_count, kd_ratio,
    count(*) OVER (PARTITION BY current_tier) AS ranked_players
FROM player_stats
WHERE kill_count >= 5
QUALIFY place <= 10
