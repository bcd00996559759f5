-- uses: points
SELECT run_id, metric, step, point AS metric_value, epoch_ms(logged_ms) AS logged_at, logged_rows
FROM points JOIN (SELECT run_id, metric, count(*) AS logged_rows FROM run_metrics GROUP BY ALL) USING (run_id, metric)
QUALIFY step = max(step) OVER (PARTITION BY run_id, metric)
