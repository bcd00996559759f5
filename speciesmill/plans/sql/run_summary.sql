-- uses: points, graded_runs
SELECT run_id, experiment, succeeded, base_model, learning_rate, dropout,
  (
    SELECT count(DISTINCT step) FROM points
    WHERE points.run_id = graded_runs.run_id AND metric IN ('train_loss', 'train_accuracy', 'val_loss', 'val_accuracy')
  ) AS epochs_logged,
  closing['train_loss'] AS train_loss, closing['train_accuracy'] AS train_accuracy,
  closing['val_loss'] AS val_loss, closing['val_accuracy'] AS val_accuracy
FROM graded_runs
