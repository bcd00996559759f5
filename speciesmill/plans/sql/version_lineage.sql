-- uses: versions, graded_runs
SELECT model_name, model_version, stage, run_id, experiment IS NOT NULL AS run_found, experiment, status AS run_status,
  epoch_ms(start_ms) AS started_at, base_model, closing['val_accuracy'] AS val_accuracy
FROM versions LEFT JOIN graded_runs USING (run_id)
