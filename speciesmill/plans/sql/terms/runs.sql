-- The training runs with their main parameters.
WITH texts AS (
  SELECT *,
    [p.val FOR p IN params IF p.name = 'status'][-1] AS status_text,
    [p.val FOR p IN params IF p.name = 'base_model'][-1] AS base_model,
    [p.val FOR p IN params IF p.name = 'learning_rate'][-1] AS rate_text,
    [p.val FOR p IN params IF p.name = 'dropout'][-1] AS dropout_text
  FROM training_runs
)
SELECT *,
  status = 'FINISHED' AND status_text IS DISTINCT FROM 'failed' AS succeeded,
  CASE WHEN regexp_full_match(rate_text, '[ 0-9.eE+-]+') THEN try_cast(rate_text AS DOUBLE) END AS learning_rate,
  CASE WHEN regexp_full_match(dropout_text, '[ 0-9.eE+-]+') THEN try_cast(dropout_text AS DOUBLE) END AS dropout
FROM texts
