-- uses: named_calls
WITH dated AS (SELECT day, species_name, day < min(day) OVER () + 7 AS in_baseline FROM named_calls),
later AS (SELECT day, species_name, count(*) AS n FROM dated WHERE NOT in_baseline GROUP BY ALL),
baseline AS (
  SELECT *, unnest((SELECT list(DISTINCT day) FROM later)) AS day
  FROM (SELECT species_name, count(*) AS n FROM dated WHERE in_baseline GROUP BY ALL)
),
counts AS (
  SELECT day, species_name, coalesce(baseline.n, 0) AS baseline_calls, coalesce(later.n, 0) AS day_calls
  FROM later FULL JOIN baseline USING (day, species_name)
),
shares AS (
  SELECT *, greatest(day_calls / sum(day_calls) OVER (PARTITION BY day), 0.0001) AS p,
    greatest(baseline_calls / (SELECT count(*) FROM dated WHERE in_baseline), 0.0001) AS q
  FROM counts
)
SELECT * EXCLUDE (p, q), (p - q) * ln(p / q) AS psi_term, sum((p - q) * ln(p / q)) OVER (PARTITION BY day) AS day_psi
FROM shares
