-- uses: named_calls
SELECT species_name, band, count(*) AS predictions
FROM (
  SELECT species_name,
    CASE WHEN round(100 * confidence) >= 80 THEN 'high' WHEN round(100 * confidence) >= 60 THEN 'medium' ELSE 'low' END
      AS band
  FROM named_calls
)
GROUP BY CUBE (species_name, band)
HAVING count(*) > 0
