-- uses: calls, stage_changes
WITH stages AS (
  SELECT model_version, event_at, arg_max(stage, place) AS stage
  FROM stage_changes
  WHERE model_name = 'species-classifier'
  GROUP BY ALL
)
SELECT day, calls.model_version, count(*) AS calls, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
  count(*) FILTER (http_status >= 400) AS errors, avg(confidence) FILTER (scored) AS mean_confidence,
  count(*) FILTER (stage IS DISTINCT FROM 'Production') AS off_production_calls
FROM calls ASOF LEFT JOIN stages ON calls.model_version = stages.model_version AND predicted_at >= event_at
WHERE calls.model_version IS NOT NULL
GROUP BY day, calls.model_version
