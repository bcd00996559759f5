-- uses: variables, exported
SELECT environment_id, name,
  CASE WHEN text IS NULL THEN 'missing' WHEN text = secret THEN 'in_sync' ELSE 'stale' END AS state
FROM exported LEFT JOIN variables USING (environment_id, name)
