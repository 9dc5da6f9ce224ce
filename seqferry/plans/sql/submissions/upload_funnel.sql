-- uses: submit_uploads, manifest_ingest, server_sample_ids, latest_status
SELECT org_id, count(row_no) AS n_listed,
    count(row_no) FILTER (outcome != 'invalid') AS n_valid,
    count(row_no) FILTER (outcome NOT IN ('invalid', 'not_decontaminated')) AS n_cleaned,
    count(row_no) FILTER (outcome NOT IN ('invalid', 'not_decontaminated', 'no_ids', 'duplicate_content')) AS n_named,
    count(row_no) FILTER (outcome = 'submitted') AS n_submitted,
    count(row_no) FILTER (outcome = 'submitted' AND known_status != 'Uploaded') AS n_processed,
    count(row_no) FILTER (outcome = 'submitted' AND known_status = 'Released') AS n_released
FROM submit_uploads
JOIN manifests USING (upload_id)
LEFT JOIN manifest_ingest USING (upload_id)
LEFT JOIN server_sample_ids USING (upload_id, row_no)
LEFT JOIN latest_status USING (sample_guid)
GROUP BY org_id
