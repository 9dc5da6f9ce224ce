-- uses: closing_calls, grants, grant_entries, upload_retry_state
WITH counted AS (
    SELECT upload_id, batch_guid, described_at, marked_at, count(DISTINCT sample_guid) AS n_samples,
        count(DISTINCT sample_guid) FILTER (state = 'done') AS n_done,
        count(DISTINCT sample_guid) FILTER (state = 'exhausted') AS n_exhausted
    FROM closing_calls
    LEFT JOIN grants USING (upload_id)
    LEFT JOIN grant_entries USING (upload_id)
    LEFT JOIN upload_retry_state USING (upload_id, sample_guid)
    GROUP BY ALL
)
SELECT upload_id, batch_guid, n_samples, n_done, n_exhausted,
    CASE WHEN n_samples = 0 THEN 'no_ids'
        WHEN n_exhausted > 0 THEN 'files_exhausted'
        WHEN n_done < n_samples THEN 'files_pending'
        WHEN described_at IS NULL THEN 'metadata_pending'
        WHEN marked_at IS NULL THEN 'mark_pending'
        ELSE 'complete' END AS state,
    marked_at IS NOT NULL AND state != 'complete' AS false_mark
FROM counted
