-- uses: points
SELECT run_id, step,
  max(point) FILTER (metric = 'train_loss') AS train_loss,
  max(point) FILTER (metric = 'train_accuracy') AS train_accuracy,
  max(point) FILTER (metric = 'val_loss') AS val_loss,
  max(point) FILTER (metric = 'val_accuracy') AS val_accuracy
FROM points
WHERE metric IN ('train_loss', 'train_accuracy', 'val_loss', 'val_accuracy')
GROUP BY run_id, step
