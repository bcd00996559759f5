-- uses: graded_runs, versions
SELECT experiment, graded_runs.run_id, status, epoch_ms(start_ms) AS started_at,
  closing['final_train_accuracy'] AS final_train_accuracy,
  closing['final_val_accuracy'] AS final_val_accuracy,
  closing['test_accuracy'] AS test_accuracy,
  closing['final_train_loss'] AS final_train_loss,
  closing['final_val_loss'] AS final_val_loss,
  closing['test_loss'] AS test_loss,
  model_version, stage AS model_stage, quality, overfit
FROM graded_runs LEFT JOIN versions ON model_name = experiment
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_ms DESC, graded_runs.run_id, model_version DESC) = 1
