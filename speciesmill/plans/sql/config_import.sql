-- uses: variables, exported
SELECT environment_id, name, coalesce(secret, text) AS value,
  CASE WHEN secret IS NULL THEN 'Kept' WHEN text IS NULL THEN 'Created' ELSE 'Updated' END AS action
FROM variables FULL JOIN exported USING (environment_id, name)
