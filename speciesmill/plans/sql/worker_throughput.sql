-- uses: events
WITH timed AS (
  SELECT *,
    (epoch_us(event_at) - epoch_us(max(event_at) FILTER (status = 'queued') OVER so_far)) / 1e6 AS since_queued,
    (epoch_us(event_at) - epoch_us(max(event_at) FILTER (status = 'processing') OVER so_far)) / 1e6 AS since_started
  FROM events
  WINDOW so_far AS (PARTITION BY request_id ORDER BY event_at)
)
SELECT event_at::DATE AS day, worker,
  count(*) FILTER (status = 'processing') AS started,
  count(*) FILTER (status = 'completed') AS completed,
  avg(since_queued) FILTER (status = 'processing') AS mean_wait_seconds,
  avg(since_started) FILTER (status = 'completed') AS mean_processing_seconds,
  max(since_started) FILTER (status = 'completed') AS max_processing_seconds
FROM timed
WHERE status IN ('processing', 'completed')
GROUP BY ALL
