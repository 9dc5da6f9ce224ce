-- The reads of FASTQ and of BAM libraries, each under a number of its own.
-- uses: distinct_reads, bam_to_paired_reads, bam_to_single_reads
SELECT row_number() OVER (ORDER BY from_bam, library_id, mate, read_no) AS read_id, *, length(seq)::INTEGER AS n_bases
FROM (
    SELECT false AS from_bam, * FROM distinct_reads WHERE mate IN (0, 1, 2)
    UNION ALL SELECT true, * FROM bam_to_paired_reads
    UNION ALL SELECT true, * FROM bam_to_single_reads
)
