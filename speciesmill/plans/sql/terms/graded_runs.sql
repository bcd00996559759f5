-- uses: runs, last_values
SELECT runs.*, closing,
  CASE WHEN succeeded THEN closing['final_val_accuracy'] END AS val_accuracy,
  abs(closing['final_val_accuracy'] - closing['test_accuracy']) > 0.1::DOUBLE AS overfit,
  CASE
    WHEN closing['final_val_accuracy'] IS NULL THEN 'unknown'
    WHEN closing['final_val_accuracy'] > 0.85 THEN 'excellent'
    WHEN closing['final_val_accuracy'] > 0.75 THEN 'good'
    WHEN closing['final_val_accuracy'] > 0.65 THEN 'acceptable'
    ELSE 'poor'
  END AS quality
FROM runs LEFT JOIN last_values USING (run_id)
