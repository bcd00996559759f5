-- uses: images
SELECT object_key, class_name, row_number() OVER by_key AS "position",
  if(row_number() OVER by_key <= count(*) OVER (PARTITION BY class_name) // 5, 'validation', 'training') AS subset
FROM images
WHERE split = 'train'
WINDOW by_key AS (PARTITION BY class_name ORDER BY object_key)
