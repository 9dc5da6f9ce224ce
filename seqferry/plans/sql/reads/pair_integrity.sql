-- uses: distinct_reads
WITH mates AS (
    SELECT *, regexp_replace(split_part(read_name, ' ', 1), '/[12]$', '') AS stem,
        qual IS NULL OR length(qual) != length(seq) AS bad_qual
    FROM distinct_reads
    WHERE mate IN (1, 2)
), pairs AS (
    SELECT library_id, read_no, sum(mate) AS mates, count(DISTINCT stem) > 1 AS clash,
        count(*) FILTER (bad_qual) AS n_bad
    FROM mates
    GROUP BY library_id, read_no
)
SELECT library_id, count(*) FILTER (mates = 3) AS n_pairs, count(*) FILTER (mates = 1) AS n_only_1,
    count(*) FILTER (mates = 2) AS n_only_2, count(*) FILTER (clash) AS n_name_clashes,
    sum(n_bad)::BIGINT AS n_bad_qual, min(read_no) FILTER (mates < 3 OR clash OR n_bad > 0) AS first_bad_read_no
FROM pairs
GROUP BY library_id
