-- Use, reach and pickups of every weapon.
-- uses: silver_kills silver_pickups
SELECT
    weapon,
    count(*) AS kill_count,
    count(*) / sum(count(*)) OVER () AS kill_share,
    count(DISTINCT attacker_account_id) AS attacker_count,
    avg(distance) AS mean_distance,
    quantile_cont(distance, 0.5) AS median_distance,
    quantile_cont(distance, 0.95) AS p95_distance,
    (SELECT count(*) FROM silver_pickups WHERE item_id = weapon) AS pickup_count
FROM silver_kills
GROUP BY weapon
