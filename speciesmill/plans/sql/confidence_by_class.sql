-- uses: named_calls
SELECT species_name, count(*) AS predictions,
  avg(confidence) AS mean_confidence, min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM named_calls
GROUP BY species_name
