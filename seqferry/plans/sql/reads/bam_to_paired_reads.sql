-- uses: bam_reads
SELECT library_id, mate, dense_rank() OVER (PARTITION BY library_id ORDER BY qname) AS read_no,
    qname || '/' || mate AS read_name, seq, qual
FROM bam_reads
WHERE mate > 0
