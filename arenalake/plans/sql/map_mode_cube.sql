-- Matches by map and mode with subtotals.
-- uses: match_summary
SELECT
    ['map_mode', 'map', 'mode', 'all'][grouping(map_name, mode) + 1] AS grain,
    map_name,
    mode,
    count(*) AS match_count,
    avg((NOT is_complete)::INT) AS loss_ratio,
    sum(total_kills)::BIGINT AS kill_total,
    avg(duration_seconds) AS mean_duration_seconds
FROM match_summary
GROUP BY CUBE (map_name, mode)
HAVING count(*) > 0
