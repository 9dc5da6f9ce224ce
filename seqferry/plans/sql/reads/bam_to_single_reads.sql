-- uses: bam_reads
SELECT library_id, mate, row_number() OVER (PARTITION BY library_id ORDER BY record_no) AS read_no,
    qname AS read_name, seq, qual
FROM bam_reads
WHERE mate = 0
