-- uses: variables
WITH typed AS (
  SELECT environment_id, map(list(name), list(text)) AS texts,
    map(list(name), list(CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]{1,9} *') THEN try_cast(text AS INT) END))
      AS whole,
    map(list(name), list(CASE WHEN regexp_full_match(text, '[ 0-9.eE+-]+') THEN try_cast(text AS DOUBLE) END))
      AS numbers
  FROM variables
  GROUP BY environment_id
)
SELECT environment_id,
  if(texts['NUM_CLASSES'] IS NULL, 9, whole['NUM_CLASSES']) AS num_classes,
  if(texts['IMAGE_SIZE'] IS NULL, 224, whole['IMAGE_SIZE']) AS image_size,
  if(texts['BATCH_SIZE'] IS NULL, 32, whole['BATCH_SIZE']) AS batch_size,
  if(texts['EPOCHS'] IS NULL, 10, whole['EPOCHS']) AS epochs,
  if(texts['LEARNING_RATE'] IS NULL, 0.001, numbers['LEARNING_RATE']) AS learning_rate,
  coalesce(
    nullif(texts['TRACKING_URI'], ''),
    'http://' || coalesce(nullif(texts['TRACKING_HOST'], ''), 'localhost') || ':5000'
  ) AS tracking_uri
FROM environments LEFT JOIN typed USING (environment_id)
