-- uses: valid_samples, grants, grant_entries
SELECT upload_id, row_no, sample_name, digest, batch_guid, sample_guid,
    CASE WHEN batch_guid IS NULL THEN 'no_grant'
        WHEN sample_guid IS NULL THEN 'unmatched'
        WHEN count(*) OVER (PARTITION BY upload_id, sample_guid) > 1 THEN 'shared'
        ELSE 'assigned' END AS state
FROM (SELECT *, checksum AS digest FROM valid_samples WHERE command = 'submit')
LEFT JOIN grants USING (upload_id)
LEFT JOIN grant_entries USING (upload_id, digest)
