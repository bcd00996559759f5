-- uses: images
SELECT object_key, class_name, (row_number() OVER (PARTITION BY class_name ORDER BY object_key))::INT AS "position"
FROM images
QUALIFY "position" <= 50
