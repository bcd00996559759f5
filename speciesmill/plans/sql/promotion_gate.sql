-- uses: versions, last_values
SELECT model_name, model_version, run_id, closing['final_val_accuracy'] AS val_accuracy,
  if(val_accuracy > 0.75, 'Staging', 'None') AS new_stage
FROM versions LEFT JOIN last_values USING (run_id)
WHERE stage = 'None'
