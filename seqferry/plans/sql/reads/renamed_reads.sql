-- The kept reads of FASTQ and BAM libraries under their new numbers.
-- uses: judged_reads
SELECT *, dense_rank() OVER (PARTITION BY from_bam, library_id, mate > 0 ORDER BY read_no) AS new_no,
    new_no || if(mate = 0, '', '/' || mate) AS new_name
FROM judged_reads
WHERE kept
