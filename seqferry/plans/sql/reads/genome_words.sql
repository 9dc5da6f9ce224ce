-- Up to 31 bases from every position of every genome record, counted from 1.
-- uses: fasta_records
SELECT genome_id, kind, record_no, start + step AS position, piece[step:step + 30] AS word
FROM (
    SELECT *, unnest(range(1, least(length(piece), 1000) + 1)) AS step
    FROM (
        SELECT genome_id, kind, record_no, start, bases[start + 1:start + 1030] AS piece
        FROM fasta_records JOIN genomes USING (genome_id), range(0, n_bases, 1000) AS starts (start)
    )
)
