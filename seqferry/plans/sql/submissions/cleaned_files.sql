-- The cleaned files of every sample that is to be decontaminated.
-- uses: valid_samples, cleaned_texts
SELECT upload_id, row_no, sample_name, mate, coalesce(reads_in, 0) AS reads_in, coalesce(reads_kept, 0) AS reads_kept,
    coalesce(text, '') AS text
FROM (
    SELECT *, layout = 'bam' AS from_bam, unnest(if(instrument_platform = 'Illumina', [1, 2], [0])) AS mate
    FROM valid_samples
    WHERE command IN ('decontaminate', 'submit')
)
LEFT JOIN cleaned_texts USING (from_bam, library_id, mate)
