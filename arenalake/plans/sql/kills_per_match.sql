-- Kills per known match.
-- uses: silver_kills
SELECT match_id, count(*) AS total_kills FROM silver_kills WHERE match_id IS NOT NULL GROUP BY ALL
