-- uses: points, runs
SELECT run_id, step, point AS loss,
  row_number() OVER (PARTITION BY run_id ORDER BY step) AS place,
  CASE WHEN learning_rate > 0 THEN learning_rate ELSE 0.001 END AS first_rate
FROM points LEFT JOIN runs USING (run_id)
WHERE metric = 'val_loss'
