-- Each environment's variables: the last member of each name that is not null.
WITH objects AS (
  SELECT environment_id, CASE WHEN json_valid(variables_json) THEN variables_json END AS body FROM environments
),
members AS (
  SELECT environment_id, unnest(json_keys(body)) AS name, unnest(json_extract_string(body, '$.*')) AS text,
    generate_subscripts(json_keys(body), 1) AS place
  FROM objects
  WHERE json_type(body) = 'OBJECT'
)
SELECT environment_id, name, text FROM members
WHERE text IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY environment_id, name)
