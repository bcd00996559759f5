-- uses: effective_events, versions
WITH notes AS (
  SELECT * FROM effective_events
  WHERE event_type = 'describe' OR (event_type = 'set_tag' AND tag_key IS NOT NULL)
  QUALIFY place = max(place) OVER (PARTITION BY model_name, model_version, if(event_type = 'set_tag', tag_key, NULL))
    AND text_value IS NOT NULL
)
SELECT model_name, model_version,
  coalesce(list({'tag_key': tag_key, 'tag_value': text_value} ORDER BY tag_key) FILTER (event_type = 'set_tag'), [])
    AS tags,
  max(text_value) FILTER (event_type = 'describe') AS description
FROM versions LEFT JOIN notes USING (model_name, model_version)
GROUP BY model_name, model_version
