-- uses: cleaned_files, offline_sample_sheet
WITH samples AS (
    SELECT upload_id, row_no, sample_name, min(strlen(text)) < 100 AS too_small, sum(reads_in)::BIGINT AS reads_in,
        sum(reads_kept)::BIGINT AS reads_kept, list(md5(text) ORDER BY mate) AS text_md5,
        bool_or(min(strlen(text)) < 100) OVER (PARTITION BY upload_id) AS failed
    FROM cleaned_files
    GROUP BY upload_id, row_no, sample_name
)
SELECT samples.upload_id, samples.row_no, sample_name, if(failed, 'failure', 'completed') AS status, too_small,
    reads_in, reads_kept, text_md5, assigned_batch, assigned_run_number, assigned_sample_name
FROM samples
LEFT JOIN offline_sample_sheet AS sheet
    ON sheet.upload_id = samples.upload_id AND sheet.row_no = samples.row_no AND NOT failed
