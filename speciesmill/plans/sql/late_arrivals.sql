-- uses: calls
SELECT date_trunc('hour', predicted_at) AS hour_start, count(*) AS calls,
  count(*) FILTER (newest_before > predicted_at + INTERVAL 10 MINUTE) AS late_calls,
  max(epoch_us(logged_at) - epoch_us(predicted_at)) / 1e6 AS max_delay_seconds
FROM (
  SELECT *, max(predicted_at) OVER (ORDER BY epoch_us(logged_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS newest_before
  FROM calls
)
GROUP BY ALL
