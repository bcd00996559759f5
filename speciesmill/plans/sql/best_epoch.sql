-- uses: points
SELECT run_id, step AS best_step, accuracy.point AS best_val_accuracy, loss.point AS val_loss
FROM (SELECT * FROM points WHERE metric = 'val_accuracy' AND point > 0) AS accuracy
LEFT JOIN (SELECT * FROM points WHERE metric = 'val_loss') AS loss USING (run_id, step)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy.point DESC, step) = 1
