-- uses: judged_reads, read_words, either_strand
WITH host_only AS (
    SELECT kmer FROM either_strand WHERE kind = 'host' EXCEPT SELECT kmer FROM either_strand WHERE kind = 'target'
), places AS (
    SELECT DISTINCT read_id, unnest(range(position, position + 31)) AS place
    FROM read_words JOIN host_only ON word = kmer
    WHERE read_id IN (SELECT read_id FROM judged_reads WHERE kept AND NOT from_bam)
), runs AS (
    SELECT read_id, count(*) AS run
    FROM (SELECT read_id, place - row_number() OVER (PARTITION BY read_id ORDER BY place) AS island FROM places)
    GROUP BY read_id, island
)
SELECT library_id, mate, read_no, n_bases, sum(run)::INTEGER AS host_bases, max(run)::INTEGER AS longest_run
FROM runs JOIN judged_reads USING (read_id)
GROUP BY ALL
