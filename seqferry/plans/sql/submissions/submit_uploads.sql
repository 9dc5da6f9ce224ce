-- uses: manifest_shapes, decontaminate_uploads, server_sample_ids, upload_retry_state, closing_calls
WITH samples AS (
    SELECT upload_id, batch_guid, status, ids.state AS id_state, sent.state AS file_state
    FROM server_sample_ids AS ids
    JOIN decontaminate_uploads USING (upload_id, row_no)
    LEFT JOIN upload_retry_state AS sent USING (upload_id, sample_guid)
), judged AS (
    SELECT upload_id, batch_guid, coalesce(n_rows, 0) AS n_samples, count(*) FILTER (file_state = 'done') AS n_done,
        CASE WHEN count(status) = 0 THEN 'invalid'
            WHEN bool_or(status = 'failure') THEN 'not_decontaminated'
            WHEN bool_or(id_state IN ('no_grant', 'unmatched')) THEN 'no_ids'
            WHEN bool_or(id_state = 'shared') THEN 'duplicate_content' END AS before_sending,
        CASE WHEN bool_or(file_state = 'exhausted') THEN 'files_exhausted'
            WHEN n_done < count(*) THEN 'files_pending'
            WHEN count(described_at) = 0 THEN 'metadata_pending'
            WHEN count(marked_at) = 0 THEN 'mark_pending'
            ELSE 'submitted' END AS when_sending
    FROM manifests
    JOIN manifest_shapes USING (upload_id)
    LEFT JOIN samples USING (upload_id)
    LEFT JOIN closing_calls USING (upload_id)
    WHERE command = 'submit'
    GROUP BY upload_id, batch_guid, n_rows
)
SELECT upload_id, coalesce(before_sending, when_sending) AS outcome,
    if(before_sending IS NULL, batch_guid, NULL) AS batch_guid, n_samples,
    if(before_sending IS NULL, n_done, 0) AS n_uploaded
FROM judged
