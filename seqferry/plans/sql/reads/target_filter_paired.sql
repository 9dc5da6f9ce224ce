-- uses: judged_reads
SELECT library_id, mate, read_no, n_bases, covered, matched, kept FROM judged_reads WHERE NOT from_bam AND mate > 0
