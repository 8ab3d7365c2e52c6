-- Each start with every end of its match.
-- uses: match_starts match_ends
SELECT *, match_end_time IS NOT NULL AS is_complete
FROM match_starts
LEFT JOIN match_ends USING (match_id)
