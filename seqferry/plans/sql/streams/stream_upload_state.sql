-- uses: upload_retry_state
SELECT upload_id, sample_guid, state, done_round, last_round FROM upload_retry_state
