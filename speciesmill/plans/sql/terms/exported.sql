-- Each environment's secret store entries: the last one of each name that has both a key and a value.
WITH exports AS (
  SELECT environment_id,
    json_extract(CASE WHEN json_valid(secret_json) THEN secret_json END, '$.entries[*]') AS entries
  FROM environments
)
SELECT environment_id, json_extract_string(entry, '$.key') AS name,
  arg_max(json_extract_string(entry, '$.text_value'), place) AS secret
FROM (SELECT environment_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM exports)
WHERE json_extract_string(entry, '$.key') <> '' AND json_extract_string(entry, '$.text_value') <> ''
GROUP BY ALL
