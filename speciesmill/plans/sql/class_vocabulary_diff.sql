-- uses: class_numbers, model_classes
WITH in_dataset AS (
  SELECT class_name, class_idx AS dataset_idx,
    unnest((SELECT list(model_version) FROM model_files WHERE model_name = 'species-classifier')) AS model_version
  FROM class_numbers
)
SELECT model_version, class_name, model_idx, dataset_idx,
  CASE
    WHEN dataset_idx IS NULL THEN 'model_only'
    WHEN model_idx IS NULL THEN 'dataset_only'
    WHEN model_idx = dataset_idx THEN 'same_index'
    ELSE 'other_index'
  END AS status
FROM model_classes AS in_model(model_version, model_idx, class_name)
FULL JOIN in_dataset USING (model_version, class_name)
