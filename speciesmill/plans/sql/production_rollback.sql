-- uses: stage_changes, versions
WITH serving AS (
  SELECT model_name, max(model_version) AS from_version, count(*) AS n
  FROM versions
  WHERE stage = 'Production'
  GROUP BY ALL
),
retired AS (
  SELECT model_name, model_version
  FROM versions SEMI JOIN (SELECT * FROM stage_changes WHERE stage = 'Production') USING (model_name, model_version)
  WHERE stage = 'Archived'
)
SELECT serving.model_name, from_version, max(model_version) AS to_version,
  if(max(model_version) IS NULL, 0, n) AS archived_versions
FROM serving LEFT JOIN retired ON retired.model_name = serving.model_name AND model_version < from_version
GROUP BY serving.model_name, from_version, n
