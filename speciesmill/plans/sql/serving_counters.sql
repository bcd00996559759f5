-- uses: calls, cache_labels
SELECT calls.day, count(*) AS requests, count(*) FILTER (http_status >= 400) AS errors,
  avg((http_status >= 400)::INT) AS error_rate,
  count(*) FILTER (hit) AS cache_hits, count(*) FILTER (NOT hit) AS cache_misses, avg(hit::INT) AS hit_rate,
  avg(ms) AS avg_response_time_ms
FROM calls LEFT JOIN cache_labels USING (prediction_id)
GROUP BY ALL
