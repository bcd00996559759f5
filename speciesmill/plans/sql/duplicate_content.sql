-- uses: images
SELECT md5(content) AS content_md5, count(*) AS copies, count(DISTINCT class_name) AS classes,
  min(object_key) AS first_key, octet_length(content) * (count(*) - 1) AS redundant_bytes
FROM images
GROUP BY content
HAVING count(*) > 1
