-- Every read with the target filter's verdict.
-- uses: all_reads, read_words, either_strand
WITH hits AS (
    SELECT read_id, least(k, lead(position) OVER (PARTITION BY read_id ORDER BY position) - position) AS gained
    FROM (
        SELECT read_id, position, if(mate = 0, 15, 21) AS k, word[:k] AS kmer
        FROM read_words JOIN all_reads USING (read_id)
    )
    SEMI JOIN (FROM either_strand WHERE kind = 'target') USING (k, kmer)
), scored AS (
    SELECT all_reads.*, coalesce(total, 0)::INTEGER AS covered,
        covered > 0 AND (covered >= 50 OR 2 * covered >= n_bases) AS matched
    FROM all_reads LEFT JOIN (SELECT read_id, sum(gained) AS total FROM hits GROUP BY read_id) USING (read_id)
)
SELECT *, bool_or(matched) OVER (PARTITION BY from_bam, library_id, mate > 0, read_no) AS kept FROM scored
