-- uses: images
SELECT count(*) FILTER (split = 'train') AS train_images,
  count(*) FILTER (split = 'val') AS val_images,
  count(*) FILTER (split = 'test') AS test_images,
  count(*) AS total_images,
  count(DISTINCT class_name)::INT AS num_classes,
  coalesce(list(DISTINCT class_name ORDER BY class_name), []) AS species,
  {
    'train': 'datasets/processed_images/train/',
    'val': 'datasets/processed_images/val/',
    'test': 'datasets/processed_images/test/',
    'annotations': 'datasets/annotations/'
  } AS paths
FROM images
