-- The rows of manifests without violations, with the checksum and library of their first file.
-- uses: listed_samples, staged_violations
SELECT DISTINCT listed.*, checksum, library_id
FROM listed_samples AS listed
JOIN folder_files AS held ON held.upload_id = listed.upload_id
    AND path = CASE layout WHEN 'bam' THEN bam WHEN 'single' THEN fastq ELSE fastq1 END
WHERE listed.upload_id NOT IN (SELECT upload_id FROM staged_violations)
