-- uses: points
SELECT run_id, map(list(metric), list(point)) AS closing
FROM (SELECT * FROM points QUALIFY step = max(step) OVER (PARTITION BY run_id, metric))
GROUP BY run_id
