-- uses: graded_runs
SELECT experiment, count(*) AS runs, count(*) FILTER (succeeded) AS succeeded_runs,
  count(*) FILTER (status = 'RUNNING') AS running_runs,
  sum(end_ms - start_ms) FILTER (end_ms >= start_ms) / 1000 AS total_seconds,
  avg(end_ms - start_ms) FILTER (end_ms >= start_ms) / 1000 AS mean_seconds,
  max(val_accuracy) AS best_val_accuracy, avg(val_accuracy) AS mean_val_accuracy
FROM graded_runs
GROUP BY experiment
