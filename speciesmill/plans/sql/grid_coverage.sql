-- uses: runs
WITH planned AS (
  SELECT sweep_id, began, (n + 1)::INT AS trial, ['small', 'medium', 'large'][n // 4 + 1] AS backbone,
    ['0.001', '0.0001'][n // 2 % 2 + 1] AS rate, ['0.2', '0.5'][n % 2 + 1] AS dropped
  FROM (
    SELECT sweep_id, epoch_ms(min(start_ms)) AS began, unnest(range(12)) AS n
    FROM runs
    WHERE sweep_id IS NOT NULL
    GROUP BY sweep_id
  )
)
SELECT planned.sweep_id, trial, backbone, rate::DOUBLE AS learning_rate, dropped::DOUBLE AS dropout,
  backbone || '_lr' || rate || '_dropout' || dropped || strftime(began, '_%Y%m%d_%H%M%S') AS planned_name,
  count(run_id) AS runs, count(*) FILTER (succeeded) AS succeeded_runs
FROM planned LEFT JOIN runs
  ON runs.sweep_id = planned.sweep_id AND base_model = backbone
  AND runs.learning_rate = rate::DOUBLE AND runs.dropout = dropped::DOUBLE
GROUP BY ALL
