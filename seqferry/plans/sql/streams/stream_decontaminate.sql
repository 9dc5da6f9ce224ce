-- uses: judged_reads
SELECT library_id, mate, read_no, n_bases, covered, NOT matched AS by_mate FROM judged_reads WHERE kept AND NOT from_bam
