-- uses: manifest_shapes, staged_violations, valid_samples
WITH errors AS (
    SELECT upload_id, count(*) AS n_errors,
        to_json(list({'sample': sample_name, 'error': message} ORDER BY position)) AS entries
    FROM staged_violations
    GROUP BY upload_id
), files AS (
    SELECT upload_id, row_no, sample_name, split_part(bam, '.bam', 1) AS stem,
        CASE WHEN layout = 'single' THEN [fastq]
            WHEN layout = 'paired' THEN [fastq1, fastq2]
            WHEN instrument_platform = 'Illumina' THEN [stem || '_1.fastq.gz', stem || '_2.fastq.gz']
            ELSE [stem || '.fastq.gz'] END AS names
    FROM valid_samples
), listed AS (
    SELECT upload_id, to_json(list({'sample': sample_name, 'files': names} ORDER BY row_no)) AS entries
    FROM files
    GROUP BY upload_id
)
SELECT upload_id, if(errors.n_errors IS NULL, 'completed', 'failure') AS status, coalesce(n_rows, 0) AS n_samples,
    coalesce(errors.n_errors, 0) AS n_errors,
    CASE WHEN problem IS NOT NULL THEN to_json({'instantiation': {'status': status, 'message': problem}})
        ELSE to_json({'validation': {'status': status, 'samples': coalesce(errors.entries, listed.entries)}})
    END::VARCHAR AS document
FROM manifest_shapes LEFT JOIN errors USING (upload_id) LEFT JOIN listed USING (upload_id)
