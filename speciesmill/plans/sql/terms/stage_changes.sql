-- uses: effective_events
-- Every change of a version's stage to a different one. 'Deleted' stands for its removal.
WITH own AS (
  SELECT model_name, model_version, place, event_id, event_at,
    CASE event_type WHEN 'register' THEN 'None' WHEN 'delete' THEN 'Deleted' ELSE stage END AS stage,
    event_type = 'transition' AND stage IN ('Staging', 'Production') AND archive_existing AS archives,
    lead(place) OVER (PARTITION BY model_name, model_version ORDER BY place) AS next_place
  FROM effective_events
  WHERE event_type IN ('register', 'delete')
    OR (event_type = 'transition' AND stage IN ('None', 'Staging', 'Production', 'Archived'))
),
by_others AS (
  SELECT own.model_name, own.model_version, other.place, other.event_id, other.event_at, 'Archived' AS stage
  FROM own JOIN own AS other
    ON other.model_name = own.model_name AND other.stage = own.stage AND other.archives
    AND other.place > own.place AND coalesce(other.place < own.next_place, true)
)
SELECT model_name, model_version, place, event_id, event_at, stage, superseded
FROM (SELECT *, false AS superseded FROM own UNION ALL BY NAME SELECT *, true AS superseded FROM by_others)
QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY model_name, model_version ORDER BY place)
