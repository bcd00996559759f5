-- uses: calls
WITH binned AS (
  SELECT day, confidence, least(floor(10 * confidence), 9)::INT AS bin, day < min(day) OVER () + 7 AS in_baseline
  FROM calls
  WHERE scored
),
days AS (
  SELECT day, count(*) AS calls, avg(confidence) AS mean_confidence FROM binned WHERE NOT in_baseline GROUP BY day
),
baseline AS (SELECT bin, count(*) / sum(count(*)) OVER () AS expected FROM binned WHERE in_baseline GROUP BY bin),
shares AS (
  SELECT day, calls, mean_confidence, greatest(n / calls, 0.0001) AS p, greatest(expected, 0.0001) AS q
  FROM (SELECT *, unnest(range(10)) AS bin FROM days)
  LEFT JOIN (SELECT day, bin, count(*) AS n FROM binned GROUP BY ALL) USING (day, bin)
  LEFT JOIN baseline USING (bin)
)
SELECT day, calls, mean_confidence, (SELECT avg(confidence) FROM binned WHERE in_baseline) AS baseline_confidence,
  sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY day, calls, mean_confidence
