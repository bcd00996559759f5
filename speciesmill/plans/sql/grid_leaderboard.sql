-- uses: graded_runs
SELECT run_id, sweep_id, val_accuracy,
  CASE WHEN val_accuracy IS NOT NULL THEN (row_number() OVER best_first)::INT END AS rank,
  coalesce(val_accuracy > greatest(max(val_accuracy) OVER earlier, 0), false) AS new_best
FROM graded_runs
WHERE sweep_id IS NOT NULL
WINDOW best_first AS (PARTITION BY sweep_id ORDER BY val_accuracy DESC NULLS LAST, start_ms, run_id),
  earlier AS (PARTITION BY sweep_id ORDER BY start_ms, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
