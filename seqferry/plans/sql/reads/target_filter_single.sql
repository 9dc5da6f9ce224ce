-- uses: judged_reads
SELECT library_id, read_no, n_bases, covered, kept FROM judged_reads WHERE NOT from_bam AND mate = 0
