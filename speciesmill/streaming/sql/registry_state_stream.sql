-- uses: versions
SELECT model_name, count(*) AS versions, max(model_version) AS latest_version,
  max(model_version) FILTER (stage = 'Production') AS production_version,
  max(model_version) FILTER (stage = 'Staging') AS staging_version
FROM versions
GROUP BY model_name
