-- uses: all_reads, read_words, either_strand
SELECT library_id, mate, read_no,
    read_id IN (SELECT read_id FROM read_words JOIN either_strand ON word = kmer AND kind = 'host') AS suspect
FROM all_reads
WHERE NOT from_bam
