-- uses: stage_changes
SELECT event_id AS start_event_id, model_name, model_version, event_at AS started_at,
  lead(event_at) OVER history AS ended_at,
  CASE
    WHEN lead(superseded) OVER history THEN 'superseded'
    WHEN lead(stage) OVER history = 'Deleted' THEN 'deleted'
    WHEN lead(stage) OVER history IS NOT NULL THEN 'transition'
  END AS end_reason
FROM stage_changes
WINDOW history AS (PARTITION BY model_name, model_version ORDER BY place)
QUALIFY stage = 'Production'
