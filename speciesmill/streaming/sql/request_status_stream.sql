-- uses: messages, events
WITH latest AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_at DESC, event_id DESC) = 1
),
marked AS (
  SELECT request_id, status AS last_status, event_at AS updated_at,
    coalesce(event_at + INTERVAL 24 HOUR <= (SELECT max(event_at) FROM events), false) AS expired
  FROM latest FULL JOIN (SELECT DISTINCT request_id FROM messages WHERE reason IS NULL) USING (request_id)
)
SELECT *, if(expired OR last_status IS NULL, 'processing', last_status) AS reported_status FROM marked
