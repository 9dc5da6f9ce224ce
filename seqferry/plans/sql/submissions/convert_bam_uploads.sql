-- uses: valid_samples, bam_to_paired_reads, bam_to_single_reads
SELECT upload_id, row_no, mate,
    split_part(bam, '.bam', 1) || if(mate = 0, '', '_' || mate) || '.fastq.gz' AS file_name, count(read_no) AS n_reads,
    md5(coalesce(
        string_agg('@' || read_name || concat_ws(chr(10), '', seq, '+', qual, ''), '' ORDER BY read_no),
        ''
    )) AS text_md5
FROM (SELECT *, unnest(if(instrument_platform = 'Illumina', [1, 2], [0])) AS mate FROM valid_samples)
LEFT JOIN (FROM bam_to_paired_reads UNION ALL FROM bam_to_single_reads) USING (library_id, mate)
WHERE layout = 'bam' AND library_id IS NOT NULL
GROUP BY upload_id, row_no, mate, bam
