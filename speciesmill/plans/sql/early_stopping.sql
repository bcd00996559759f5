-- uses: losses
WITH marked AS (
  SELECT *, coalesce(loss < coalesce(min(loss) OVER earlier, 'inf'::DOUBLE), false) AS improves
  FROM losses
  WINDOW earlier AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stalls AS (
  SELECT *, place >= 3 AND NOT bool_or(improves) OVER (PARTITION BY run_id ORDER BY step ROWS 2 PRECEDING) AS stalled
  FROM marked
),
ends AS (
  SELECT run_id, bool_or(stalled) AS stopped, coalesce(min(step) FILTER (stalled), max(step)) AS stop_step
  FROM stalls
  GROUP BY run_id
)
SELECT run_id, stopped, stop_step,
  max(step) FILTER (improves AND step <= stop_step) AS best_step,
  min(loss) FILTER (step <= stop_step) AS best_val_loss,
  count(*) FILTER (step > stop_step) AS points_saved
FROM marked JOIN ends USING (run_id)
GROUP BY run_id, stopped, stop_step
