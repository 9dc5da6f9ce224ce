-- Up to 31 bases in upper case from every position of every read, counted from 1.
-- uses: all_reads
SELECT read_id, start + step AS position, piece[step:step + 30] AS word
FROM (
    SELECT *, unnest(range(1, least(length(piece), 200) + 1)) AS step
    FROM (
        SELECT read_id, start, upper(seq[start + 1:start + 230]) AS piece
        FROM all_reads, range(0, n_bases, 200) AS starts (start)
    )
)
