WITH files AS (SELECT * FROM bucket_objects WHERE NOT ends_with(object_key, '/')),
stored AS (SELECT * FROM files WHERE starts_with(object_key, 'datasets/') AND object_key <> 'datasets/metadata.json'),
delivered AS (
  SELECT 'datasets/' || substr(object_key, length('incoming/') + 1) AS object_key, content
  FROM files
  WHERE regexp_full_match(object_key, '(?s)incoming/(processed_images/(train|val|test)/.*|annotations/.*|README\.md)')
)
SELECT object_key,
  octet_length(coalesce(delivered.content, stored.content)) AS content_bytes,
  md5(coalesce(delivered.content, stored.content)) AS content_md5,
  CASE
    WHEN delivered.content IS NULL THEN 'kept'
    WHEN stored.content IS NULL THEN 'created'
    WHEN stored.content = delivered.content THEN 'unchanged'
    ELSE 'replaced'
  END AS action
FROM stored FULL JOIN delivered USING (object_key)
