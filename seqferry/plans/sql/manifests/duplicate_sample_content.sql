-- uses: valid_samples
SELECT checksum, count(*) AS n_samples, count(DISTINCT sample_name) AS n_names,
    count(DISTINCT upload_id) AS n_manifests, max(in_manifest) > 1 AS within_manifest,
    first(upload_id ORDER BY received_at, upload_id, row_no) AS first_upload_id,
    first(sample_name ORDER BY received_at, upload_id, row_no) AS first_sample_name
FROM (SELECT *, count(*) OVER (PARTITION BY upload_id, checksum) AS in_manifest FROM valid_samples)
WHERE checksum IS NOT NULL
GROUP BY checksum
HAVING n_names > 1
