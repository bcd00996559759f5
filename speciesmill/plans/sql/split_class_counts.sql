-- uses: images
SELECT split, class_name, count(*) AS images, sum(size_bytes)::BIGINT AS total_bytes
FROM images
GROUP BY ROLLUP (split, class_name)
HAVING count(*) > 0
