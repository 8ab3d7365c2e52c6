-- The runs that exceed a rule's limit.
WITH readings AS (
    UNPIVOT (SELECT run_timestamp, COLUMNS(* EXCLUDE (run_timestamp))::DOUBLE FROM quality_history)
    ON duplicate_count, incomplete_matches, loss_ratio, total_events, total_matches
    INTO NAME metric VALUE observed_value
)
SELECT
    run_timestamp, rule_name, metric, observed_value, max_value,
    NOT lag(observed_value > max_value, 1, false)
        OVER (PARTITION BY rule_name ORDER BY run_timestamp) AS is_new
FROM readings
JOIN quality_limits USING (metric)
QUALIFY observed_value > max_value
