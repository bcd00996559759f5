-- uses: versions
SELECT model_name, model_version, max(model_version) OVER of_model AS kept_version,
  if(model_version = kept_version, 'Production', 'Archived') AS new_stage
FROM versions
WHERE stage = 'Production'
WINDOW of_model AS (PARTITION BY model_name)
QUALIFY count(*) OVER of_model > 1
