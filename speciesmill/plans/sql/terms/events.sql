-- The status events, each once, their times in UTC.
SELECT DISTINCT event_id, request_id, status, worker, timezone('UTC', event_at) AS event_at FROM status_events
