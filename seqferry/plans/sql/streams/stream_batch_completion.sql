-- uses: batch_completion
SELECT upload_id, batch_guid, n_samples, n_done, state, false_mark FROM batch_completion
