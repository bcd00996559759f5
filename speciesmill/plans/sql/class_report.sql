-- uses: usable_outputs
WITH tested AS (SELECT run_id, label, predicted AS guess FROM usable_outputs WHERE phase = 'test'),
counted AS (
  SELECT run_id, class_id, count(*) FILTER (label = class_id) AS support,
    count(*) FILTER (guess = class_id) AS predicted, count(*) FILTER (label = class_id AND guess = class_id) AS correct
  FROM (SELECT DISTINCT run_id, unnest([label, guess]) AS class_id FROM tested) JOIN tested USING (run_id)
  GROUP BY ALL
),
rated AS (
  SELECT *, if(predicted = 0, 0, correct / predicted) AS "precision", if(support = 0, 0, correct / support) AS recall,
    2 * correct / (support + predicted) AS f1
  FROM counted
)
SELECT *, avg(f1) OVER of_run AS macro_f1, sum(f1 * support) OVER of_run / sum(support) OVER of_run AS weighted_f1
FROM rated
WINDOW of_run AS (PARTITION BY run_id)
