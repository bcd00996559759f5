SELECT upload_id,
  CASE
    WHEN content_type IS NULL OR NOT starts_with(content_type, 'image/') THEN 'not_image'
    WHEN declared_bytes IS NULL OR declared_bytes < 0 THEN 'unknown_size'
    WHEN declared_bytes > 10485760 THEN 'too_large'
    ELSE 'ok'
  END AS verdict,
  verdict = 'ok' AS admitted
FROM uploads
