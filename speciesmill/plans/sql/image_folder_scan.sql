SELECT substr(object_key, length('datasets/processed_images/') + 1) AS relative_path,
  octet_length(content) AS content_bytes,
  md5(content) AS content_md5,
  regexp_matches(object_key, '(?i)\.(png|jpg|jpeg)$') AS is_image
FROM bucket_objects
WHERE starts_with(object_key, 'datasets/processed_images/') AND NOT ends_with(object_key, '/')
  AND octet_length(content) > 0
