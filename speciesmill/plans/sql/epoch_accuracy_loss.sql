-- uses: usable_outputs
WITH per_batch AS (
  SELECT run_id, phase, epoch, batch_no, count(*) AS size, count(*) FILTER (predicted = label) AS correct,
    avg(loss) AS batch_loss
  FROM usable_outputs
  GROUP BY ALL
)
SELECT run_id, phase, epoch, coalesce(sum(size), 0)::BIGINT AS samples, count(size) AS batches,
  coalesce(100 * sum(correct) / sum(size), 0) AS accuracy_percent, coalesce(avg(batch_loss), 0) AS loss
FROM (SELECT DISTINCT run_id, phase, epoch FROM sample_outputs) LEFT JOIN per_batch USING (run_id, phase, epoch)
GROUP BY ALL
