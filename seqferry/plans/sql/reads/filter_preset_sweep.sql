-- uses: all_reads, read_words, either_strand
WITH lengths (k) AS (VALUES (13), (15), (21), (31)),
hits AS (
    SELECT read_id, k, least(k, lead(position) OVER (PARTITION BY read_id, k ORDER BY position) - position) AS gained
    FROM (SELECT read_id, position, k, word[:k] AS kmer FROM read_words, lengths)
    SEMI JOIN (FROM either_strand WHERE kind = 'target') USING (k, kmer)
), trials AS (
    SELECT if(mate = 0, 'long', 'short') AS tech, k, min_bases, n_bases,
        covered >= min_bases OR 2 * covered >= n_bases AS matched
    FROM (FROM all_reads, lengths, (VALUES (30), (50), (100)) AS thresholds (min_bases) WHERE NOT from_bam)
    LEFT JOIN (SELECT read_id, k, sum(gained) AS covered FROM hits GROUP BY ALL) USING (read_id, k)
)
SELECT tech, k, min_bases, count(*) AS n_reads, count(*) FILTER (matched) AS n_matched,
    sum(if(matched, n_bases, 0))::BIGINT AS bases_matched
FROM trials
GROUP BY ALL
