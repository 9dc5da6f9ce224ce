-- uses: renamed_reads
SELECT library_id, mate, read_no, new_no, new_name, seq, qual FROM renamed_reads WHERE NOT from_bam
