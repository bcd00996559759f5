-- uses: images
SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_idx
FROM (SELECT DISTINCT class_name FROM images)
