-- uses: effective_events, versions, graded_runs
WITH present AS (
  SELECT * FROM effective_events
  WHERE event_type = 'set_tag'
  QUALIFY place = max(place) OVER (PARTITION BY model_name, model_version, tag_key) AND text_value IS NOT NULL
),
offered AS (
  SELECT model_name, model_version, unnest(['val_accuracy', 'test_accuracy', 'base_model', 'training_date']) AS tag_key,
    unnest([
      closing['final_val_accuracy']::VARCHAR::DECIMAL(38, 4)::VARCHAR,
      closing['test_accuracy']::VARCHAR::DECIMAL(38, 4)::VARCHAR,
      base_model,
      epoch_ms(start_ms)::DATE::VARCHAR
    ]) AS tag_value
  FROM versions JOIN graded_runs USING (run_id)
)
SELECT * FROM offered ANTI JOIN present USING (model_name, model_version, tag_key) WHERE tag_value IS NOT NULL
