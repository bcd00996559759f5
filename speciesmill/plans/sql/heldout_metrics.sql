-- uses: usable_outputs
SELECT run_id, phase, epoch, count(*) AS samples, avg((predicted = label)::INT) AS accuracy,
  avg((classes_above < 3)::INT) AS top3_accuracy, avg((classes_above < 5)::INT) AS top5_accuracy,
  avg(-ln(greatest(exp(-loss), 1e-7))) AS log_loss
FROM usable_outputs
WHERE phase IN ('val', 'test')
GROUP BY ALL
