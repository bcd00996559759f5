-- uses: calls
SELECT date_trunc('minute', predicted_at) AS minute_start, count(*) AS calls,
  count(*) FILTER (scored) AS predictions, count(*) FILTER (http_status >= 400) AS errors
FROM calls
GROUP BY ALL
