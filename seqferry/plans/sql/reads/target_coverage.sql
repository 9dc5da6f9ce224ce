-- uses: judged_reads, read_words, genome_kmers, fasta_records
WITH seen AS (
    SELECT DISTINCT library_id, word[:21] AS kmer
    FROM read_words JOIN judged_reads USING (read_id)
    WHERE kept AND NOT from_bam
), starts AS (
    SELECT DISTINCT library_id, genome_id, record_no, position
    FROM seen
    JOIN (
        SELECT genome_id, record_no, position, unnest([kmer, reversed]) AS kmer
        FROM genome_kmers
        WHERE kind = 'target' AND k = 21
    ) USING (kmer)
), stretches AS (
    SELECT *, lead(position) OVER (PARTITION BY library_id, genome_id, record_no ORDER BY position) - position AS step
    FROM starts
)
SELECT library_id, genome_id, record_no, sum(if(position IS NULL, 0, least(21, step)))::BIGINT AS covered_bases,
    covered_bases / nullif(n_bases, 0) AS breadth,
    coalesce(greatest(min(position) - 1, max(step) - 21, n_bases - max(position) - 20), n_bases) AS longest_gap
FROM (
    FROM (SELECT DISTINCT library_id FROM fastq_reads),
        (SELECT genome_id, record_no, n_bases FROM fasta_records JOIN genomes USING (genome_id) WHERE kind = 'target')
)
LEFT JOIN stretches USING (library_id, genome_id, record_no)
GROUP BY library_id, genome_id, record_no, n_bases
