-- uses: calls
SELECT day, le_ms, count(*) FILTER (ms <= le_ms::DOUBLE) AS calls, sum(if(ms <= le_ms::DOUBLE, ms, 0)) AS sum_ms
FROM (
  SELECT day, ms, unnest(string_split('5 10 25 50 75 100 250 500 750 1000 2500 5000 7500 10000 +Inf', ' ')) AS le_ms
  FROM calls
  WHERE ms IS NOT NULL
)
GROUP BY day, le_ms
