-- uses: calls
SELECT span_start, span_start + INTERVAL 5 MINUTE AS span_end, count(*) AS calls, count(*) / 300 AS calls_per_second,
  avg((http_status >= 400)::INT) AS error_rate, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM (SELECT *, date_trunc('minute', predicted_at) - to_minutes(unnest(range(5))) AS span_start FROM calls)
GROUP BY span_start
