-- uses: listed_samples
WITH entries AS (
    SELECT * EXCLUDE (header, layout, command)
    FROM listed_samples
    WHERE org_id IS NOT NULL AND batch IS NOT NULL AND sample_name IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY upload_id, batch, sample_name)
)
SELECT upload_id, row_no, column_name, lag(upload_id) OVER sendings AS previous_upload_id,
    lag(new_value) OVER sendings AS old_value, new_value
FROM entries UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (
        run_number, fastq, fastq1, fastq2, bam, control, collection_date, tags, country, region, district,
        specimen_organism, host, instrument_platform, primer_scheme
    )
)
WINDOW sendings AS (PARTITION BY org_id, batch, sample_name, column_name ORDER BY received_at, upload_id)
QUALIFY previous_upload_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
