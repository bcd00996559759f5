-- uses: messages
WITH positions AS (
  SELECT msg_partition, msg_offset, unnest(image_urls) AS image_url,
    ((generate_subscripts(image_urls, 1) - 1) // 32)::INT AS chunk_no
  FROM messages
  WHERE reason IS NULL
),
chunks AS (
  SELECT msg_partition, msg_offset, chunk_no, count(*)::INT AS urls,
    sum(least(coalesce(elapsed_ms, 0), 10000))::BIGINT AS fetch_ms
  FROM positions LEFT JOIN web_images USING (image_url)
  GROUP BY ALL
)
SELECT *, (sum(fetch_ms) OVER (PARTITION BY msg_partition, msg_offset ORDER BY chunk_no))::BIGINT AS elapsed_ms
FROM chunks
