-- uses: batch_completion, grant_entries, upload_retry_state, closing_calls
WITH stopped AS (SELECT upload_id, batch_guid FROM batch_completion WHERE ends_with(state, '_pending')),
steps AS (
    SELECT DISTINCT upload_id, 1 AS phase, 'file' AS kind, batch_guid || '/' || sample_guid AS target,
        coalesce(last_round + 1, 1) AS next_round
    FROM stopped JOIN grant_entries USING (upload_id) LEFT JOIN upload_retry_state USING (upload_id, sample_guid)
    WHERE done_round IS NULL
    UNION ALL
    SELECT upload_id, 2, 'metadata', batch_guid, NULL
    FROM stopped JOIN closing_calls USING (upload_id)
    WHERE described_at IS NULL
    UNION ALL
    SELECT upload_id, 3, 'mark', batch_guid || '/upload_done.txt', NULL FROM stopped
)
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY phase, target)::INTEGER AS step_no, kind, target,
    next_round
FROM steps
