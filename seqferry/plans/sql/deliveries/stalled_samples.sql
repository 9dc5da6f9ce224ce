-- uses: upload_retry_state, closing_calls, latest_status
SELECT upload_id, sample_guid, marked_at,
    CASE WHEN n_replies IS NULL THEN 'never_polled' WHEN known_status IS NULL THEN 'no_answer' ELSE 'still_uploaded' END
        AS reason,
    polled_at AS last_polled_at, (epoch_us(present) - epoch_us(marked_at)) // 3600000000 AS waiting_hours
FROM upload_retry_state
JOIN closing_calls USING (upload_id)
LEFT JOIN latest_status USING (sample_guid),
    (SELECT max(polled_at) AS present FROM status_replies)
WHERE state = 'done' AND marked_at < present - INTERVAL 48 HOURS AND coalesce(known_status, 'Uploaded') = 'Uploaded'
