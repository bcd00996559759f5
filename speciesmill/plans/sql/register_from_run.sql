-- uses: runs, versions
WITH registered AS (SELECT * FROM registry_events WHERE event_type = 'register'),
latest AS (
  SELECT * FROM runs WHERE succeeded
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_ms DESC, run_id) = 1
),
added AS (
  SELECT experiment, 1 + coalesce((SELECT max(model_version) FROM registered WHERE model_name = experiment), 0), run_id
  FROM latest ANTI JOIN registered USING (run_id)
)
SELECT model_name, model_version, run_id, if(displaced, 'Archived', stage) AS stage,
  if(displaced, 'archived', 'none') AS change
FROM (SELECT *, stage = 'Production' AND model_name IN (SELECT experiment FROM added) AS displaced FROM versions)
UNION ALL
SELECT *, 'Production', 'registered' FROM added
