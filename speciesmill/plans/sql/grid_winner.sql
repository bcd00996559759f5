-- uses: graded_runs
SELECT sweep_id, trials, competing, run_id, val_accuracy, base_model, learning_rate, dropout
FROM (
  SELECT sweep_id, count(*) AS trials, count(*) FILTER (val_accuracy > 0) AS competing
  FROM graded_runs
  WHERE sweep_id IS NOT NULL
  GROUP BY sweep_id
)
LEFT JOIN (
  SELECT * FROM graded_runs
  WHERE val_accuracy > 0
  QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY val_accuracy DESC, start_ms, run_id) = 1
) USING (sweep_id)
