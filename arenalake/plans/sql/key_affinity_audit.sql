-- Partitions and disorder of each match.
-- uses: deliveries
SELECT
    match_id,
    count(*) AS row_count,
    count(DISTINCT kafka_partition) AS partition_count,
    count(*) FILTER (behind > 0) AS out_of_order_count,
    coalesce(max(behind), 0) / 1e6 AS max_disorder_seconds
FROM (
    SELECT
        *,
        max(epoch_us(happened)) OVER (PARTITION BY match_id, kafka_partition ORDER BY kafka_offset)
            - epoch_us(happened) AS behind
    FROM deliveries
    WHERE stage = 'bronze' AND match_id IS NOT NULL
)
GROUP BY match_id
