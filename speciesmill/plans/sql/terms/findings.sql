-- uses: variables, settings
WITH checked AS (
  SELECT *, true AS required, unnest([
    'FOLDER_ID', 'ZONE', 'SUBNET_ID', 'SECURITY_GROUP_ID', 'SERVICE_ACCOUNT_ID',
    'BUCKET_NAME', 'ACCESS_KEY', 'SECRET_KEY'
  ]) AS name
  FROM settings
  UNION ALL
  SELECT *, false, unnest([
    'SSH_PUBLIC_KEY', 'TRACKING_URI', 'NUM_CLASSES', 'IMAGE_SIZE', 'BATCH_SIZE', 'EPOCHS', 'LEARNING_RATE'
  ])
  FROM settings
),
marked AS (
  SELECT environment_id, name, text,
    CASE
      WHEN required AND text IS NULL THEN 'missing'
      WHEN required AND text = '' THEN 'empty'
      WHEN (required OR name = 'TRACKING_URI') AND text = 'placeholder' THEN 'placeholder'
      WHEN name = 'SSH_PUBLIC_KEY' AND length(coalesce(text, '')) < 100 THEN 'short_key'
      WHEN (name = 'NUM_CLASSES' AND num_classes IS NULL) OR (name = 'IMAGE_SIZE' AND image_size IS NULL)
        OR (name = 'BATCH_SIZE' AND batch_size IS NULL) OR (name = 'EPOCHS' AND epochs IS NULL)
        OR (name = 'LEARNING_RATE' AND learning_rate IS NULL) THEN 'malformed'
      WHEN (name = 'NUM_CLASSES' AND num_classes NOT BETWEEN 2 AND 100)
        OR (name = 'IMAGE_SIZE' AND image_size NOT IN (128, 160, 192, 224, 256))
        OR (name = 'BATCH_SIZE' AND batch_size NOT BETWEEN 8 AND 128)
        OR (name = 'EPOCHS' AND epochs < 1) THEN 'range'
    END AS rule
  FROM checked LEFT JOIN variables USING (environment_id, name)
)
SELECT *, if(rule = 'placeholder' OR (rule = 'range' AND name <> 'EPOCHS'), 'warning', 'error') AS severity
FROM marked
WHERE rule IS NOT NULL
