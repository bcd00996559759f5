-- uses: images, class_numbers
SELECT object_key, substr(object_key, length('datasets/processed_images/') + 1) AS relative_path,
  split, class_name, class_idx, size_bytes
FROM images JOIN class_numbers USING (class_name)
