-- uses: runs
WITH registered AS (SELECT * FROM registry_events WHERE event_type = 'register')
SELECT run_id, experiment, epoch_ms(start_ms) AS started_at,
  experiment IN (SELECT model_name FROM registered) AS model_known
FROM runs ANTI JOIN registered USING (run_id)
WHERE succeeded
