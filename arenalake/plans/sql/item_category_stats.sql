-- Pickups per category.
-- uses: silver_pickups
SELECT category, count(*) AS pickup_count FROM silver_pickups GROUP BY ALL
