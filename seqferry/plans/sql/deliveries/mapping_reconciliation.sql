-- uses: mapping_ingest, grants, grant_entries, upload_retry_state
SELECT mapping_id, row_no, sample_guid, upload_id,
    CASE WHEN sample_guid IS NULL THEN 'no_name'
        WHEN row_number() OVER (PARTITION BY mapping_id, sample_guid ORDER BY row_no) > 1 THEN 'repeated'
        WHEN upload_id IS NULL THEN 'not_granted'
        WHEN assigned_batch != batch_guid THEN 'wrong_batch'
        WHEN done_round IS NULL THEN 'not_uploaded'
        ELSE 'ok' END AS finding
FROM (SELECT *, assigned_sample_name AS sample_guid FROM mapping_ingest)
LEFT JOIN (SELECT sample_guid, min(upload_id) AS upload_id FROM grant_entries GROUP BY sample_guid) USING (sample_guid)
LEFT JOIN grants USING (upload_id)
LEFT JOIN upload_retry_state USING (upload_id, sample_guid)
