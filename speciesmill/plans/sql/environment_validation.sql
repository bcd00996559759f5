-- uses: findings
SELECT environment_id, (count(*) FILTER (severity = 'error'))::INT AS errors,
  (count(*) FILTER (severity = 'warning'))::INT AS warnings, errors = 0 AS passed
FROM environments LEFT JOIN findings USING (environment_id)
GROUP BY environment_id
