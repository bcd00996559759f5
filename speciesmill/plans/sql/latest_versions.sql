-- uses: versions
SELECT model_name, stage, model_version, run_id, count(*) OVER in_stage AS versions
FROM versions
WINDOW in_stage AS (PARTITION BY model_name, stage)
QUALIFY model_version = max(model_version) OVER in_stage
