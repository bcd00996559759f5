-- uses: events
WITH openings AS (SELECT request_id, min(event_at) AS opened_at FROM events WHERE status = 'queued' GROUP BY ALL),
changes AS (
  SELECT opened_at AS changed_at, 1 AS change FROM openings
  UNION ALL
  SELECT min(event_at), -1
  FROM events JOIN openings USING (request_id)
  WHERE status = 'completed' AND event_at >= opened_at
  GROUP BY request_id
),
minutes AS (
  SELECT date_trunc('minute', changed_at) AS minute_start,
    count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed
  FROM changes
  GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER (ORDER BY minute_start))::BIGINT AS backlog FROM minutes
