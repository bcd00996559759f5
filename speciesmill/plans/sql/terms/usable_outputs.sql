WITH outputs AS (SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM sample_outputs)
SELECT run_id, phase, epoch, batch_no, label,
  (list_position(logits, list_max(logits)) - 1)::INT AS predicted,
  len([logit FOR logit IN logits IF logit > logits[label + 1]]) AS classes_above,
  list_max(logits) - logits[label + 1] + ln(list_sum([exp(logit - list_max(logits)) FOR logit IN logits])) AS loss
FROM outputs
WHERE label BETWEEN 0 AND len(logits) - 1 AND len([logit FOR logit IN logits IF isfinite(logit)]) = len(logits)
