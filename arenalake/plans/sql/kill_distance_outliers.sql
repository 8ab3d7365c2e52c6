-- Kills with a modified z-score of distance above 3.5.
-- uses: silver_kills
SELECT *, 0.6745 * (distance - median_distance) / median_deviation AS score
FROM (
    SELECT *, median(abs(distance - median_distance)) OVER (PARTITION BY weapon) AS median_deviation
    FROM (
        SELECT
            event_id, attacker_account_id, weapon, distance,
            median(distance) OVER (PARTITION BY weapon) AS median_distance
        FROM silver_kills
        WHERE weapon IS NOT NULL AND distance IS NOT NULL
    )
)
WHERE median_deviation > 0 AND score > 3.5
