-- The dataset images of the picture store.
SELECT *, string_split(object_key, '/')[3] AS split, string_split(object_key, '/')[4] AS class_name
FROM bucket_objects
WHERE regexp_full_match(object_key, '(?s)datasets/processed_images/(train|val|test)/[^/]+/.*\.(?i:png|jpg|jpeg)')
  AND string_split(object_key, '/')[4] NOT IN ('datasets', '.DS_Store')
