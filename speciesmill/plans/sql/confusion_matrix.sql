-- uses: usable_outputs
SELECT run_id, label, predicted, count(*) AS samples,
  count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share_of_label
FROM usable_outputs
WHERE phase = 'test'
GROUP BY run_id, label, predicted
