-- The prediction log without repeated rows, its times in UTC.
SELECT DISTINCT
  * REPLACE (timezone('UTC', predicted_at) AS predicted_at, timezone('UTC', logged_at) AS logged_at),
  timezone('UTC', predicted_at)::DATE AS day,
  coalesce(http_status = 200 AND species_id IS NOT NULL AND isfinite(confidence) AND confidence BETWEEN 0 AND 1, false)
    AS scored,
  CASE WHEN isfinite(processing_time_ms) AND processing_time_ms >= 0 THEN processing_time_ms END AS ms
FROM prediction_log
