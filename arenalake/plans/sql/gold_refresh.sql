-- The size of each Gold table.
-- uses: player_stats match_summary item_category_stats
WITH gold AS (
    SELECT 'player_stats' AS table_name, kill_count AS events, current_tier IS NULL AS is_unknown
    FROM player_stats
    UNION ALL SELECT 'match_summary', total_kills, duration_seconds IS NULL FROM match_summary
    UNION ALL SELECT 'item_category_stats', pickup_count, category IS NULL FROM item_category_stats
)
SELECT
    table_name,
    count(events) AS row_count,
    coalesce(sum(events), 0)::BIGINT AS event_total,
    coalesce(max(events), 0) AS event_max,
    count(*) FILTER (is_unknown) AS unknown_count
FROM (VALUES ('player_stats'), ('match_summary'), ('item_category_stats')) names (table_name)
LEFT JOIN gold USING (table_name)
GROUP BY ALL
