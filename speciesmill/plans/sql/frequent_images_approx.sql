-- uses: calls
SELECT image_hash, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM calls
WHERE image_hash IS NOT NULL
GROUP BY image_hash
QUALIFY 500 * estimated_calls >= total_calls
