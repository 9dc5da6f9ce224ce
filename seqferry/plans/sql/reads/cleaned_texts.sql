-- The cleaned FASTQ text of every library and mate that has reads.
-- uses: all_reads, renamed_reads
SELECT every.from_bam, every.library_id, every.mate, count(*) AS reads_in, count(new_no) AS reads_kept,
    coalesce(
        string_agg(
            '@' || new_name || chr(10) || kept.seq || chr(10) || '+' || chr(10)
                || coalesce(kept.qual, repeat('"', kept.n_bases)) || chr(10),
            '' ORDER BY new_no
        ),
        ''
    ) AS text
FROM all_reads AS every LEFT JOIN (SELECT * EXCLUDE (kept) FROM renamed_reads) AS kept USING (read_id)
GROUP BY every.from_bam, every.library_id, every.mate
