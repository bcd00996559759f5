-- uses: messages, events
WITH matched AS (
  SELECT msg_partition, msg_offset, request_id, (2 * len(image_urls))::INT AS estimated_seconds, appended_at,
    (
      SELECT min(event_at) FROM events
      WHERE events.request_id = messages.request_id AND status = 'completed'
        AND event_at BETWEEN appended_at AND appended_at + INTERVAL 24 HOUR
    ) AS completed_at
  FROM messages
  WHERE reason IS NULL
)
SELECT * EXCLUDE (appended_at), (epoch_us(completed_at) - epoch_us(appended_at)) / 1e6 AS turnaround_seconds,
  turnaround_seconds <= estimated_seconds AS on_time
FROM matched
