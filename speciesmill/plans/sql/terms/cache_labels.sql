-- uses: calls
WITH RECURSIVE
cached AS (
  SELECT prediction_id, image_hash, predicted_at, day FROM calls WHERE http_status = 200 AND image_hash IS NOT NULL
),
entries(image_hash, written_at) AS (
  SELECT image_hash, min(predicted_at) FROM cached GROUP BY image_hash
  UNION ALL
  SELECT image_hash, min(predicted_at)
  FROM entries JOIN cached USING (image_hash)
  WHERE predicted_at >= written_at + INTERVAL 1 HOUR
  GROUP BY image_hash
)
SELECT cached.*, written_at,
  row_number() OVER (PARTITION BY cached.image_hash, written_at ORDER BY predicted_at, prediction_id) > 1 AS hit
FROM cached ASOF JOIN entries ON cached.image_hash = entries.image_hash AND predicted_at >= written_at
