-- uses: calls
SELECT prediction_id, client_id, row_number() OVER history AS call_no,
  avg(confidence) OVER (history ROWS 99 PRECEDING) AS mean_confidence
FROM calls
WHERE scored AND client_id IS NOT NULL
WINDOW history AS (PARTITION BY client_id ORDER BY predicted_at, prediction_id)
