-- uses: effective_events, stage_changes
SELECT model_name, model_version, birth.run_id, birth.event_at AS registered_at, latest.stage,
  latest.event_at AS stage_since
FROM (SELECT * FROM stage_changes QUALIFY place = max(place) OVER (PARTITION BY model_name, model_version)) AS latest
JOIN effective_events AS birth USING (model_name, model_version)
WHERE birth.event_type = 'register' AND latest.stage <> 'Deleted'
