-- uses: named_calls
SELECT client_id,
  (row_number() OVER (PARTITION BY client_id ORDER BY predicted_at DESC, prediction_id DESC))::INT AS rank,
  prediction_id, predicted_at, species_name, confidence
FROM named_calls
WHERE client_id IS NOT NULL
QUALIFY rank <= 10
