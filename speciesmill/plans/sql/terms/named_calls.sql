-- uses: calls, model_classes
SELECT calls.*, coalesce(species_name, 'Unknown') AS species_name
FROM calls LEFT JOIN model_classes USING (model_version, species_id)
WHERE scored
