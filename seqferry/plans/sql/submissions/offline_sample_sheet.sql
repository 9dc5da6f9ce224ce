-- uses: valid_samples, batch_codes, run_numbers
SELECT upload_id, row_no, batch AS local_batch, run_numbers.run_number AS local_run_number,
    sample_name AS local_sample_name, batch_code AS assigned_batch, assigned_run_number,
    concat_ws('-', digest[1:8], digest[9:12], '4' || digest[13:15], 'a' || digest[16:18], digest[19:30])
        AS assigned_sample_name
FROM (
    SELECT valid_samples.*, sha256(concat_ws(':', sha256(content), upload_id, row_no)) AS digest
    FROM valid_samples JOIN manifests USING (upload_id)
)
JOIN batch_codes USING (upload_id)
JOIN run_numbers USING (upload_id, row_no)
