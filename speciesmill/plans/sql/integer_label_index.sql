SELECT object_key, string_split(object_key, '/')[3] AS split,
  try_cast(string_split(object_key, '/')[-2] AS INT) AS label
FROM bucket_objects
WHERE regexp_full_match(object_key, '(?s)datasets/numbered_images/(train|val)/.*\.(?i:png|jpg|jpeg)')
  AND regexp_full_match(string_split(object_key, '/')[-2], '[0-9]{1,9}')
