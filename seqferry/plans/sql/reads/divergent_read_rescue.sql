-- uses: judged_reads, read_words, either_strand
WITH words AS MATERIALIZED (
    SELECT DISTINCT read_id, library_id, kept, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS word
    FROM read_words JOIN judged_reads USING (read_id)
    WHERE NOT from_bam AND regexp_full_match(word, '[ACGT]{31}')
        AND len([letter FOR letter IN ['A', 'C', 'G', 'T'] IF contains(word, letter)]) >= 3
        AND word NOT IN (SELECT kmer FROM either_strand WHERE kind = 'host')
), step_1 AS (
    SELECT read_id, 1 AS round_no, count(*) AS n_shared
    FROM (FROM words WHERE NOT kept) SEMI JOIN (FROM words WHERE kept) USING (library_id, word)
    GROUP BY read_id HAVING count(*) >= 20
), step_2 AS (
    FROM step_1 UNION ALL
    SELECT read_id, 2, count(*)
    FROM (FROM words WHERE NOT kept AND read_id NOT IN (SELECT read_id FROM step_1))
    SEMI JOIN (FROM words WHERE kept OR read_id IN (SELECT read_id FROM step_1)) USING (library_id, word)
    GROUP BY read_id HAVING count(*) >= 20
), step_3 AS (
    FROM step_2 UNION ALL
    SELECT read_id, 3, count(*)
    FROM (FROM words WHERE NOT kept AND read_id NOT IN (SELECT read_id FROM step_2))
    SEMI JOIN (FROM words WHERE kept OR read_id IN (SELECT read_id FROM step_2)) USING (library_id, word)
    GROUP BY read_id HAVING count(*) >= 20
)
SELECT library_id, mate, read_no, round_no, n_shared::INTEGER AS n_shared FROM step_3 JOIN judged_reads USING (read_id)
