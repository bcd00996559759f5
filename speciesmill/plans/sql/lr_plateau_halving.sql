-- uses: losses
WITH RECURSIVE replay(run_id, place, step, rate, next_rate, best, waited) AS (
  SELECT DISTINCT run_id, 0::BIGINT, NULL::BIGINT, first_rate, first_rate, 'inf'::DOUBLE, 0 FROM losses
  UNION ALL
  SELECT run_id, place, step, rate,
    if(NOT improves AND waited = 1 AND rate > 1e-7, greatest(rate / 2, 1e-7), rate),
    if(improves, loss, best),
    if(improves, 0, (waited + 1) % 2)
  FROM (
    SELECT losses.*, next_rate AS rate, best, waited, coalesce(loss < best - 0.0001, false) AS improves
    FROM replay JOIN losses ON losses.run_id = replay.run_id AND losses.place = replay.place + 1
  )
)
SELECT run_id, step, rate AS learning_rate, next_rate AS next_learning_rate, next_rate < rate AS reduced
FROM replay
WHERE place > 0
