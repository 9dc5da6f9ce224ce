-- uses: cleaned_texts
SELECT library_id, mate, library_id || '.reads' || if(mate = 0, '', '_' || mate) || '.fastq.gz' AS file_name,
    reads_kept AS n_reads, strlen(text) AS text_bytes, md5(text) AS text_md5
FROM cleaned_texts
WHERE NOT from_bam
