-- The registry events from each version's first register to its first delete, numbered in the order they apply.
WITH ordered AS (
  SELECT * REPLACE (timezone('UTC', event_at) AS event_at), row_number() OVER (ORDER BY event_at, event_id) AS place
  FROM registry_events
),
born AS (
  SELECT *, min(place) FILTER (event_type = 'register') OVER (PARTITION BY model_name, model_version) AS birth
  FROM ordered
  QUALIFY place = birth OR (place > birth AND event_type <> 'register')
)
SELECT * FROM born
QUALIFY coalesce(place <= min(place) FILTER (event_type = 'delete') OVER (PARTITION BY model_name, model_version), true)
