-- uses: cache_labels
SELECT image_hash, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses, max(written_at) AS written_at
FROM cache_labels
GROUP BY image_hash
