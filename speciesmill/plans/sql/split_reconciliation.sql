WITH files AS (
  SELECT string_split(object_key, '/')[1] AS side, string_split(object_key, '/')[3] AS split,
    string_split(object_key, '/')[4:] AS rest, content
  FROM bucket_objects
  WHERE regexp_full_match(object_key, '(?s)(incoming|datasets)/processed_images/[a-z]+/.*[^/]')
),
pairs AS (
  SELECT split, delivered.content AS sent, stored.content AS kept
  FROM (SELECT * FROM files WHERE side = 'incoming') AS delivered
  FULL JOIN (SELECT * FROM files WHERE side = 'datasets') AS stored USING (split, rest)
)
SELECT split, count(sent) AS source_files, count(kept) AS target_files,
  count(sent) FILTER (kept IS NULL) AS source_only,
  count(kept) FILTER (sent IS NULL) AS target_only,
  count(*) FILTER (sent <> kept) AS differing,
  count(sent) = count(kept) AS counts_match,
  bool_and(count(sent) = count(kept)) OVER () AS all_match
FROM (VALUES ('train'), ('val'), ('test')) AS splits(split) LEFT JOIN pairs USING (split)
GROUP BY split
