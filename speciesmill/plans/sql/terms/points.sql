-- The value that counts for each run, metric and step; null if it is not finite.
SELECT run_id, metric, step, logged_ms, CASE WHEN isfinite(metric_value) THEN metric_value END AS point
FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_ms DESC, metric_value DESC) = 1
