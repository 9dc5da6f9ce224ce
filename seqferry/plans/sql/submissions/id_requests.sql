-- uses: valid_samples, batch_codes
SELECT upload_id, count(*) AS n_samples,
    CASE WHEN count(checksum) = count(*) THEN to_json({'batch': {
        'organisation': coalesce(org_name, ''), 'uploadedOn': uploaded_on, 'uploadedBy': coalesce(uploaded_by, ''),
        'samples': list(checksum ORDER BY row_no)
    }})::VARCHAR END AS document,
    CASE WHEN count(checksum) < count(*)
        THEN format('no digest for {} of {} samples', count(*) - count(checksum), count(*)) END AS reason
FROM valid_samples
JOIN (SELECT upload_id, uploaded_by FROM manifests) USING (upload_id)
JOIN batch_codes USING (upload_id)
LEFT JOIN organisations USING (org_id)
WHERE command = 'submit'
GROUP BY upload_id, org_name, uploaded_on, uploaded_by
