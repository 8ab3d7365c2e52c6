-- The deliveries behind the broker's clock, and behind the event times of earlier minutes.
-- uses: deliveries
WITH timed AS (
    SELECT
        epoch_us(kafka_timestamp) - epoch_us(happened) AS behind_broker,
        max(epoch_us(happened)) OVER (
            ORDER BY floor(epoch(kafka_timestamp) / 60) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(happened) AS behind_events
    FROM deliveries
    WHERE stage = 'bronze' AND happened IS NOT NULL
), counted AS (
    SELECT
        delay_minutes,
        (SELECT count(*) FROM timed) AS row_count,
        (SELECT count(*) FROM timed WHERE behind_broker > delay_minutes * 6e7) AS late_count,
        (SELECT count(*) FROM timed WHERE behind_events > delay_minutes * 6e7) AS dropped_count
    FROM unnest([1, 10, 60, 360, 720, 1440, 4320, 10080]) delays (delay_minutes)
)
SELECT *, dropped_count / greatest(row_count, 1) AS dropped_share FROM counted
