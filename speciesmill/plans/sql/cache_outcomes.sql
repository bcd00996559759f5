-- uses: cache_labels
SELECT prediction_id, image_hash, hit, written_at FROM cache_labels
