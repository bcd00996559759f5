-- uses: calls
SELECT day, count(*) AS calls,
  quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM calls
WHERE ms IS NOT NULL
GROUP BY day
