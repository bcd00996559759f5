-- Each classifier version's classes, numbered from 0.
SELECT model_version, (generate_subscripts(classes, 1) - 1)::INT AS species_id, unnest(classes).name AS species_name
FROM model_files
WHERE model_name = 'species-classifier'
